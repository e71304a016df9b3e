"""The command-line jobs: ingest raw files, extract cells, count a phone."""

import os
import tempfile

from cellsight.__main__ import run
from cellsight.sources.store import read_flat, read_store

# Made-up raw probe lines in two first-delivery files and one resend file.
FILES = {
    "data-a-202403050000.json": [
        "1,10900000001,x,x,x,x,x,x,x,2024-03-05 00:01:00,518207-2",
        "2,10900000002,x,x,x,x,x,x,x,2024-03-05 00:02:00,518207-1",
        "id,phone,a,b,c,d,e,f,g,time,cgi",
    ],
    "data-b-202403050010.json": ["3,10900000001,x,x,x,x,x,x,x,2024-03-05 00:11:00,320716-1", ""],
    "resend-a-202403050020.json": ["1,10900000001,x,x,x,x,x,x,x,2024-03-05 00:01:00,518207-2"],
}


def test_ingest_extract_count(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    for name, lines in FILES.items():
        with open(os.path.join(landing, name), "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")
    store, out, quarantine = (os.path.join(work, x) for x in ("store", "extract", "quarantine"))
    got = run(spark, ["ingest", "--input", landing, "--store", store, "--quarantine", quarantine])
    assert got == {"kept": 4, "too_few_fields": 1, "bad_time": 1}
    assert read_store(spark, store).count() == 4
    assert spark.read.parquet(quarantine).count() == 2
    run(spark, ["extract", "--store", store, "--cells", "518207-2,518207-2", "--output", out])
    assert read_flat(spark, out).count() == 4
    assert run(spark, ["count", "--input", f"{landing}/data*.json", "--phone", "10900000001"]) == {
        "phone": "10900000001",
        "records": 2,
    }
