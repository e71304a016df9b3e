"""The published report: visitors on each highway every 20 minutes, from raw files to a dataset by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellsight.functions.parsing import parse_lines, rejected_rows
from cellsight.functions.timewin import utc_day, window_start
from cellsight.operators.lines import distinct_kept_lines, file_window_start
from cellsight.plans.signal_jobs import DISTINCT_KEPT_LINES_SQL
from cellsight.session import fresh_dir
from cellsight.sources.parts import read_parts, replace_parts
from cellsight.sources.tables import read_table


def highway_visitors(records: DataFrame, cells: DataFrame, observations: DataFrame) -> DataFrame:
    """Records, phones, and how many of them were observed on the same road and as non-residents, per road and window.

    Records are counted per phone first, so what is known of a phone is
    looked up once for each road and window and not for each record.
    """
    roads = cells.where("road_code IS NOT NULL").select("cgi", "road_code")
    seen = records.join(roads, "cgi").groupBy("road_code", window_start(F.col("lastTime")).alias("window_start"), "phone").agg(F.count(F.lit(1)).alias("n"))
    away = F.coalesce(F.max(~F.col("is_resident")), F.lit(False))
    known = observations.join(roads, "cgi").groupBy("road_code", "phone").agg(away.alias("nonresident"))
    return seen.join(known, ["road_code", "phone"], "left").groupBy("road_code", "window_start").agg(
        F.sum("n").alias("records"),
        F.count("phone").alias("phones"),
        F.count("nonresident").alias("observed"),
        F.count_if("nonresident").alias("nonresidents"),
    )


def publish_highway_report(
    spark: SparkSession, lines: DataFrame, cells: DataFrame, observations: DataFrame, report: str, rejects: str, zone: str = "UTC"
) -> DataFrame:
    """Bring the report and the rejected lines up to date with the raw ``lines``, and return the report.

    ``lines`` (file_name, line_no, value) must be all lines delivered for the
    days that they touch, since these days are replaced. Rejected lines are
    kept with their reasons, by the day of the file's name.
    """
    parsed = parse_lines(lines, zone)
    visitors = highway_visitors(distinct_kept_lines(parsed), cells, observations).withColumn("day", utc_day(F.col("window_start")))
    replace_parts(spark, report, visitors, "day")
    delivered = utc_day(file_window_start(F.col("file_name")))
    replace_parts(spark, rejects, rejected_rows(parsed, ["file_name", "line_no", "value"]).withColumn("day", delivered), "day")
    return read_parts(spark, report, visitors.schema).drop("day")


def daily_highway_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = [read_table(spark, tables_dir, name) for name in ("signal_log", "cell_sites", "observations")]
    return publish_highway_report(spark, *tables, fresh_dir(spark, "highway-report"), fresh_dir(spark, "rejected-lines"))


#: Every distinct kept line on a road, with what the observations of that road say of its phone.
DAILY_HIGHWAY_REPORT_SQL = f"""
WITH known AS (
  SELECT c.road_code, o.phone, coalesce(bool_or(NOT o.is_resident), false) AS away
  FROM observations o JOIN cell_sites c ON o.cgi = c.cgi WHERE c.road_code IS NOT NULL GROUP BY ALL
), seen AS (
  SELECT c.road_code, r.phone, r."lastTime" - ((r."lastTime" % 1200000) + 1200000) % 1200000 AS window_start
  FROM ({DISTINCT_KEPT_LINES_SQL}) r JOIN cell_sites c ON r.cgi = c.cgi WHERE c.road_code IS NOT NULL
)
SELECT s.road_code, s.window_start, count(*) AS records, count(DISTINCT s.phone) AS phones,
       count(DISTINCT s.phone) FILTER (WHERE k.phone IS NOT NULL) AS observed,
       count(DISTINCT s.phone) FILTER (WHERE k.away) AS nonresidents
FROM seen s LEFT JOIN known k ON s.road_code = k.road_code AND s.phone = k.phone
GROUP BY s.road_code, s.window_start
"""
