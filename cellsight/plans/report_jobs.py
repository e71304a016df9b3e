"""Visitor report jobs over ``observations`` (and ``cell_sites`` for roads)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellsight.operators import reports
from cellsight.sources.tables import read_table


def _obs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "observations")


def single_observation_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.single_observation_reports(_obs(spark, tables_dir))


def origin_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.origin_counts(_obs(spark, tables_dir))


def origin_counts_additive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.origin_counts_additive(_obs(spark, tables_dir))


def origin_counts_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.origin_counts_rollup(_obs(spark, tables_dir))


def cell_phone_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.cell_phone_lists(_obs(spark, tables_dir))


def cell_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.cell_reports(_obs(spark, tables_dir))


def nonresident_share_per_cell(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.nonresident_share_per_cell(_obs(spark, tables_dir))


def origin_mix_per_road(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.origin_mix_per_road(_obs(spark, tables_dir), read_table(spark, tables_dir, "cell_sites"))


# -- reference SQL (DuckDB, tables as views under their own names) ------------

SINGLE_OBSERVATION_REPORTS_SQL = """
SELECT cgi,
       coalesce(CAST(origin_type AS VARCHAR), 'null') || '-' || coalesce(origin_name, 'null') AS origin_key,
       origin_type, origin_name, CAST(1 AS BIGINT) AS users,
       CAST(CASE WHEN is_resident THEN 0 WHEN NOT is_resident THEN 1 END AS BIGINT) AS nonresidents,
       [phone] AS phones
FROM observations
"""

#: Distinct phones, and distinct phones with a false residency flag, per cell and origin.
DISTINCT_ORIGIN_COUNTS_SQL = """
SELECT cgi, origin_type, origin_name,
       count(DISTINCT phone) AS users,
       count(DISTINCT phone) FILTER (WHERE is_resident = false) AS nonresidents
FROM observations GROUP BY cgi, origin_type, origin_name
"""

ADDITIVE_ORIGIN_COUNTS_SQL = """
SELECT cgi, origin_type, origin_name,
       count(*) AS users,
       count(*) FILTER (WHERE is_resident = false) AS nonresidents
FROM observations GROUP BY cgi, origin_type, origin_name
"""

ORIGIN_COUNTS_ROLLUP_SQL = """
SELECT 'origin' AS level, cgi, origin_type, origin_name,
       count(DISTINCT phone) AS users, count(DISTINCT phone) FILTER (WHERE is_resident = false) AS nonresidents
FROM observations GROUP BY cgi, origin_type, origin_name
UNION ALL
SELECT 'type', cgi, origin_type, NULL,
       count(DISTINCT phone), count(DISTINCT phone) FILTER (WHERE is_resident = false)
FROM observations GROUP BY cgi, origin_type
UNION ALL
SELECT 'cell', cgi, NULL, NULL,
       count(DISTINCT phone), count(DISTINCT phone) FILTER (WHERE is_resident = false)
FROM observations GROUP BY cgi
UNION ALL
SELECT 'all', NULL, NULL, NULL,
       count(DISTINCT phone), count(DISTINCT phone) FILTER (WHERE is_resident = false)
FROM observations
"""

CELL_PHONE_LISTS_SQL = """
SELECT cgi, count(DISTINCT phone) AS n_phones, list_sort(list(DISTINCT phone)) AS phones
FROM observations GROUP BY cgi
"""

NONRESIDENT_SHARE_SQL = """
SELECT cgi, count(DISTINCT phone) AS users,
       count(DISTINCT phone) FILTER (WHERE is_resident = false) AS nonresidents,
       (count(DISTINCT phone) FILTER (WHERE is_resident = false)) / count(DISTINCT phone) AS share
FROM observations GROUP BY cgi
"""

ORIGIN_MIX_PER_ROAD_SQL = """
SELECT c.road_code, o.origin_type,
       count(DISTINCT o.phone) AS users,
       count(DISTINCT o.phone) FILTER (WHERE o.is_resident = false) AS nonresidents
FROM observations o JOIN cell_sites c ON o.cgi = c.cgi
WHERE c.road_code IS NOT NULL
GROUP BY c.road_code, o.origin_type
"""
