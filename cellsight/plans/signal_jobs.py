"""Jobs over the raw probe log (table ``signal_log``: file_name, line_no, value)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellsight.functions.parsing import kept_records, parse_lines
from cellsight.operators import lines as line_ops
from cellsight.operators.records import phone_filter
from cellsight.plans import ingest as ingest_plan
from cellsight.session import fresh_dir
from cellsight.sources.tables import read_table

#: The handset whose records the one-phone count looks for by default.
DEFAULT_PHONE = "10900000001"
#: First deliveries are named data*.json; resends are named resend-*.json.
FIRST_DELIVERY_GLOB = "data*.json"


def _signal_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "signal_log")


def parse_signal_lines(spark: SparkSession, tables_dir: str, zone: str = "UTC") -> DataFrame:
    """Every raw line as a record or a reject reason."""
    return parse_lines(_signal_log(spark, tables_dir), zone).select(
        "file_name", "line_no", "cgi", "lastTime", "phone", "reason"
    )


def ingest_signal_log(spark: SparkSession, tables_dir: str, zone: str = "UTC") -> DataFrame:
    """Ingest the whole log into a fresh store and return the store's records."""
    store = fresh_dir(spark, "store")
    records, _ = ingest_plan.ingest_and_read(spark, _signal_log(spark, tables_dir), store, zone)
    return records


def store_read_with_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the store once, then read it back with the fixed record schema."""
    return ingest_signal_log(spark, tables_dir)


def quarantine_rejects(spark: SparkSession, tables_dir: str, zone: str = "UTC") -> DataFrame:
    """Rejected lines with their reason, written to and read back from a quarantine dataset."""
    path = fresh_dir(spark, "quarantine")
    ingest_plan.quarantine(_signal_log(spark, tables_dir), path, zone)
    return ingest_plan.read_quarantine(spark, path)


def reject_counts_per_file(spark: SparkSession, tables_dir: str, zone: str = "UTC") -> DataFrame:
    return line_ops.reject_counts_per_file(parse_lines(_signal_log(spark, tables_dir), zone))


def line_outcome_counts(spark: SparkSession, tables_dir: str, zone: str = "UTC") -> DataFrame:
    """Lines per outcome over the whole log: kept, too_few_fields and bad_time (0 when absent)."""
    return line_ops.outcome_counts(parse_lines(_signal_log(spark, tables_dir).select("value"), zone))


def file_name_glob(lines: DataFrame, glob: str) -> DataFrame:
    """Lines of files whose name matches a shell-style glob (``*`` and ``?``)."""
    regex = "^" + "".join(".*" if ch == "*" else "." if ch == "?" else ("\\" + ch if not ch.isalnum() else ch) for ch in glob) + "$"
    return lines.where(F.col("file_name").rlike(regex))


def phone_count_glob(
    spark: SparkSession, tables_dir: str, phone: str = DEFAULT_PHONE, glob: str = FIRST_DELIVERY_GLOB, zone: str = "UTC"
) -> DataFrame:
    """Count one phone's valid records across the files matching ``glob``.

    Lines are parsed before the phone filter, so a line with the right
    phone and a bad time is not counted.
    """
    lines = file_name_glob(_signal_log(spark, tables_dir), glob)
    matches = phone_filter(kept_records(parse_lines(lines.select("value"), zone)), phone)
    return matches.agg(F.count(F.lit(1)).alias("records")).select(F.lit(phone).alias("phone"), "records")


def raw_phone_counts(spark: SparkSession, tables_dir: str, glob: str = FIRST_DELIVERY_GLOB, zone: str = "UTC") -> DataFrame:
    """Valid records of every phone across the files matching ``glob``."""
    lines = file_name_glob(_signal_log(spark, tables_dir), glob)
    return line_ops.phone_counts(kept_records(parse_lines(lines.select("value"), zone)))


def late_arrivals(spark: SparkSession, tables_dir: str, zone: str = "UTC") -> DataFrame:
    parsed = parse_lines(_signal_log(spark, tables_dir).select("file_name", "value"), zone)
    return line_ops.late_arrivals(parsed).select("file_name", "window_start", "kept", "late", "max_lateness_ms")


def duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return line_ops.duplicate_lines(_signal_log(spark, tables_dir))


def dedup_resent_lines(spark: SparkSession, tables_dir: str, zone: str = "UTC") -> DataFrame:
    return line_ops.distinct_kept_lines(parse_lines(_signal_log(spark, tables_dir).select("value"), zone))


def delivery_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of time for which a gateway delivered no raw file."""
    return line_ops.delivery_gaps(read_table(spark, tables_dir, "signal_log"))


# -- reference SQL (DuckDB, tables as views under their own names) ------------
# Each statement states what the job above returns, computed independently of
# the Spark expressions, for tests that compare the two.

#: Every raw line with its record or reject reason.
PARSED_LINES_SQL = r"""
SELECT file_name, line_no, value,
       CASE WHEN reason IS NULL THEN fields[11] END AS cgi,
       CASE WHEN reason IS NULL THEN ms END AS "lastTime",
       CASE WHEN reason IS NULL THEN fields[2] END AS phone,
       reason
FROM (
  SELECT *,
         CASE WHEN n < 11 THEN 'too_few_fields' WHEN p.y = '' THEN 'bad_time' END AS reason,
         CASE WHEN n >= 11 AND p.y <> '' THEN
           epoch_ms(make_date(TRY_CAST(p.y AS INTEGER), 1, 1) + to_months(TRY_CAST(p.mo AS INTEGER) - 1))
           + (TRY_CAST(p.d AS BIGINT) - 1) * 86400000 + TRY_CAST(p.h AS BIGINT) * 3600000
           + TRY_CAST(p.mi AS BIGINT) * 60000 + TRY_CAST(p.s AS BIGINT) * 1000
         END AS ms
  FROM (
    SELECT *, len(fields) AS n,
           regexp_extract(CASE WHEN len(fields) >= 11 THEN fields[10] ELSE '' END,
             '^[ \t]*([0-9]{4})-[ \t]*([0-9]{1,4})-[ \t]*([0-9]{1,4}) [ \t]*([0-9]{1,4}):[ \t]*([0-9]{1,4}):[ \t]*([0-9]{1,4})(?:[^0-9]|$)',
             ['y', 'mo', 'd', 'h', 'mi', 's']) AS p
    FROM (SELECT file_name, line_no, value,
                 string_split(regexp_replace(value, ',+$', ''), ',') AS fields
          FROM signal_log)
  )
)
"""

PARSE_SIGNAL_LINES_SQL = f"""
SELECT file_name, line_no, cgi, "lastTime", phone, reason FROM ({PARSED_LINES_SQL})
"""

#: Records as the cell-partitioned store returns them: an empty cell reads back as null.
INGESTED_RECORDS_SQL = f"""
SELECT NULLIF(cgi, '') AS cgi, "lastTime", phone FROM ({PARSED_LINES_SQL}) WHERE reason IS NULL
"""

QUARANTINED_LINES_SQL = f"""
SELECT file_name, line_no, value, reason FROM ({PARSED_LINES_SQL}) WHERE reason IS NOT NULL
"""

REJECT_COUNTS_PER_FILE_SQL = f"""
SELECT file_name,
       count(*) AS lines,
       count(*) FILTER (WHERE reason IS NULL) AS kept,
       count(*) FILTER (WHERE reason = 'too_few_fields') AS too_few_fields,
       count(*) FILTER (WHERE reason = 'bad_time') AS bad_time,
       min("lastTime") FILTER (WHERE reason IS NULL) AS min_time,
       max("lastTime") FILTER (WHERE reason IS NULL) AS max_time
FROM ({PARSED_LINES_SQL}) GROUP BY file_name
"""

ONE_PHONE_COUNT_SQL = f"""
SELECT '10900000001' AS phone, count(*) FILTER (WHERE phone = '10900000001') AS records
FROM ({PARSED_LINES_SQL}) WHERE file_name LIKE 'data%.json' AND reason IS NULL
"""

PHONE_COUNTS_SQL = f"""
SELECT phone, count(*) AS records
FROM ({PARSED_LINES_SQL}) WHERE file_name LIKE 'data%.json' AND reason IS NULL GROUP BY phone
"""

LATE_ARRIVALS_SQL = f"""
SELECT file_name, window_start, count(*) AS kept,
       count(*) FILTER (WHERE window_start - "lastTime" > 3600000) AS late,
       max(window_start - "lastTime") AS max_lateness_ms
FROM (SELECT *, epoch_ms(strptime(regexp_extract(file_name, '([0-9]{{12}})\\.json$', 1), '%Y%m%d%H%M')) AS window_start
      FROM ({PARSED_LINES_SQL}) WHERE reason IS NULL)
GROUP BY file_name, window_start
"""

DUPLICATE_LINES_SQL = """
SELECT value, count(*) AS copies, count(DISTINCT file_name) AS files, min(file_name) AS first_file
FROM signal_log WHERE value <> '' GROUP BY value HAVING count(*) >= 2
"""

DISTINCT_KEPT_LINES_SQL = f"""
SELECT cgi, "lastTime", phone FROM (
  SELECT DISTINCT value, cgi, "lastTime", phone FROM ({PARSED_LINES_SQL}) WHERE reason IS NULL)
"""

LINE_OUTCOME_COUNTS_SQL = f"""
SELECT o.outcome, coalesce(c.lines, 0) AS lines
FROM (VALUES ('kept'), ('too_few_fields'), ('bad_time')) o(outcome)
LEFT JOIN (SELECT coalesce(reason, 'kept') AS outcome, count(*) AS lines FROM ({PARSED_LINES_SQL}) GROUP BY 1) c
  ON o.outcome = c.outcome
"""

#: Ten-minute windows without a file, per gateway, joined to runs.
DELIVERY_GAPS_SQL = """
WITH seen AS (
  SELECT DISTINCT split_part(file_name, '-', 2) AS gateway,
         epoch_ms(strptime(regexp_extract(file_name, '([0-9]{12})', 1), '%Y%m%d%H%M')) // 600000 AS w
  FROM signal_log WHERE starts_with(file_name, 'data-')),
missing AS (
  SELECT g.gateway, t.w FROM (SELECT DISTINCT gateway FROM seen) g,
         (SELECT unnest(range(min(w), max(w) + 1)) AS w FROM seen) t
  WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.gateway = g.gateway AND s.w = t.w)),
runs AS (SELECT gateway, w, w - row_number() OVER (PARTITION BY gateway ORDER BY w) AS run FROM missing)
SELECT gateway, min(w) * 600000 AS gap_start, (max(w) + 1) * 600000 AS gap_end, count(*) AS missing
FROM runs GROUP BY gateway, run
"""
