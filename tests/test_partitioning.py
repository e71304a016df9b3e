"""Results do not depend on how the input or the shuffles are partitioned."""

from cellsight.operators import flows, reports, sequences
from cellsight.functions.parsing import kept_records, parse_lines


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_results_independent_of_partitioning(spark, tables):
    s = spark.read.parquet(f"{tables}/sightings.parquet")
    o = spark.read.parquet(f"{tables}/observations.parquet")
    lines = spark.read.parquet(f"{tables}/signal_log.parquet")
    jobs = {
        "cells": lambda s, o, l: flows.cell_window_counts(s),
        "origins": lambda s, o, l: reports.origin_counts(o),
        "visits": lambda s, o, l: sequences.phone_trajectory(s),
        "kept": lambda s, o, l: kept_records(parse_lines(l)),
    }
    base = {k: _rows(f(s, o, lines)) for k, f in jobs.items()}
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        for k, f in jobs.items():
            assert _rows(f(s.repartition(7), o.repartition(5), lines.repartition(11))) == base[k], k
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
