"""Command-line entry for the core jobs: ingest, extract and count.

    python -m cellsight ingest  --input 'landing/data*.json' --store store/ [--quarantine q/] [--zone UTC]
    python -m cellsight extract --store store/ --cells 518207-1,518207-2 --output extract/ [--semi]
    python -m cellsight count   --input 'landing/data*.json' --phone 10900000001 [--zone UTC]

Master and other settings come from ``spark-submit`` or the environment;
``spark.checkpoint.dir`` should name a shared folder.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from cellsight.functions.parsing import kept_records, parse_lines
from cellsight.operators.records import phone_filter
from cellsight.plans import extract_jobs, ingest
from cellsight.session import build_session


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="cellsight", description=__doc__.split("\n")[0])
    sub = p.add_subparsers(dest="command", required=True)
    i = sub.add_parser("ingest", help="parse raw files and append the records to the cell-partitioned store")
    i.add_argument("--input", required=True, help="raw files: a path or glob")
    i.add_argument("--store", required=True)
    i.add_argument("--quarantine", help="also write rejected lines with their reason here")
    i.add_argument("--zone", default="UTC", help="time zone of the wall-clock times in the lines")
    e = sub.add_parser("extract", help="append the store's records of the listed cells to a Parquet dataset")
    e.add_argument("--store", required=True)
    e.add_argument("--cells", required=True, help="comma-separated cell ids")
    e.add_argument("--output", required=True)
    e.add_argument("--semi", action="store_true", help="a record at most once however often its cell is listed")
    c = sub.add_parser("count", help="count one phone's valid records across raw files")
    c.add_argument("--input", required=True, help="raw files: a path or glob")
    c.add_argument("--phone", required=True)
    c.add_argument("--zone", default="UTC")
    return p


def run(spark: SparkSession, argv: list[str]) -> dict:
    """Run one command and return its result as a small dictionary."""
    args = _parser().parse_args(argv)
    if args.command == "ingest":
        lines = ingest.read_raw_text(spark, args.input)
        report = ingest.ingest(lines, args.store, args.zone)
        if args.quarantine:
            ingest.quarantine(lines, args.quarantine, args.zone)
        return {"kept": report.kept, "too_few_fields": report.too_few_fields, "bad_time": report.bad_time}
    if args.command == "extract":
        cells = [c for c in args.cells.split(",") if c]
        extract_jobs.extract(spark, args.store, cells, args.output, semi=args.semi)
        return {"output": args.output}
    lines = ingest.read_raw_text(spark, args.input).select("value")
    n = phone_filter(kept_records(parse_lines(lines, args.zone)), args.phone).agg(F.count(F.lit(1))).first()[0]
    return {"phone": args.phone, "records": int(n)}


def main(argv: list[str] | None = None) -> None:
    spark = build_session(app_name="cellsight")
    print(json.dumps(run(spark, sys.argv[1:] if argv is None else argv)))


if __name__ == "__main__":
    main()
