"""Medians, forecasts, the daily report and SQL over named tables, mostly on rows made up here."""

import random
import tempfile

import pytest
from pyspark.sql import functions as F

from cellsight.operators.forecast import DAY_MS, road_flow_forecast
from cellsight.operators.medians import lower_medians
from cellsight.plans import daily_report, extract_jobs, flow_jobs
from cellsight.sources.parts import read_parts, replace_parts
from cellsight.sources.tables import read_table


def test_lower_medians_of_small_and_large_groups(spark):
    rng = random.Random(3)
    groups = {"one": [5.0], "two": [2.0, 1.0], "ties": [1.0] * 50 + [2.0] * 50, "odd": [3.0, -1.0, 7.5]}
    groups["large"] = [rng.choice([rng.gauss(0, 1), 0.25, rng.random() * 1e6]) for _ in range(20_001)]
    rows = [(g, v) for g, values in groups.items() for v in values]
    found = lower_medians(spark.createDataFrame(rows, "g string, v double").repartition(7), ["g"], "v").collect()
    assert {r.g: (r.n, r.median) for r in found} == {g: (len(v), sorted(v)[(len(v) + 1) // 2 - 1]) for g, v in groups.items()}


def test_forecast_beats_repeating_the_day_before_and_sees_no_later_data(spark, tables):
    day = flow_jobs.FORECAST_DAY_MS
    flows = flow_jobs.road_20min_flow(spark, tables).drop("records")
    roads = read_table(spark, tables, "cell_sites")
    found = road_flow_forecast(flows, roads, day).collect()
    before = {(r.road_code, r.window_start + DAY_MS): r.phones for r in flows.collect()}
    error = sum((r.forecast - r.phones) ** 2 for r in found)
    repeated = sum((before.get((r.road_code, r.window_start), 0) - r.phones) ** 2 for r in found)
    assert len(found) == 72 * len({r.road_code for r in found}) and error <= 0.8 * repeated
    assert all(r.forecast >= 0 for r in found)
    later = F.when(F.col("window_start") >= day, F.col("phones") * 50 + 7).otherwise(F.col("phones"))
    changed = road_flow_forecast(flows.withColumn("phones", later), roads, day).collect()

    def forecasts(rows):
        return {(r.road_code, r.window_start): pytest.approx(r.forecast, rel=1e-6, abs=1e-9) for r in rows}

    assert forecasts(changed) == forecasts(found)


def test_publishing_the_report_again_changes_nothing(spark, tables):
    lines, cells, observations = (read_table(spark, tables, n) for n in ("signal_log", "cell_sites", "observations"))
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rejects = "file_name string, line_no long, value string, reason string, day date"
    results, set_aside = [], []
    for _ in range(2):
        report = daily_report.publish_highway_report(spark, lines, cells, observations, f"{root}/report", f"{root}/rejects")
        results.append(sorted(map(tuple, report.collect())))
        schema = spark.createDataFrame([], rejects).schema
        set_aside.append(read_parts(spark, f"{root}/rejects", schema).groupBy("reason").count().orderBy("reason").collect())
    assert results[0] == results[1] and results[0]
    assert set_aside[0] == set_aside[1] and {r.reason for r in set_aside[0]} == {"too_few_fields", "bad_time"}
    assert all(n <= o <= p <= r for _, _, r, p, o, n in results[0])


def test_only_the_days_written_are_replaced(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/days"
    rows = spark.createDataFrame([("2024-03-04", 1), ("2024-03-05", 2), (None, 3)], "day string, n int").select("n", F.to_date("day").alias("day"))
    assert read_parts(spark, root, rows.schema).count() == 0
    replace_parts(spark, root, rows, "day")
    replace_parts(spark, root, rows.where("n = 2").withColumn("n", F.lit(20)), "day")
    replace_parts(spark, root, rows.limit(0), "day")
    assert {r.n: str(r.day) for r in read_parts(spark, root, rows.schema).collect()} == {1: "2024-03-04", 20: "2024-03-05", 3: "None"}


def test_callers_can_query_the_named_tables(spark):
    records = spark.createDataFrame([("7-1", 1, "p"), ("7-2", 5, "q"), ("7-2", 9, "p")], "cgi string, lastTime long, phone string")
    watched = spark.createDataFrame([("7-2", "a"), ("7-2", "b"), (None, "a")], "cgi string, list_name string")
    statement = "SELECT r.phone FROM record r JOIN highway_cgis h ON r.cgi = h.cgi WHERE r.lastTime > :after"
    assert [r.phone for r in extract_jobs.query_records(records, watched, statement, after=5).collect()] == ["p", "p"]
    assert list(map(tuple, extract_jobs.query_records(records, watched).collect())) == [("7-2", 2, 2, 9)]
