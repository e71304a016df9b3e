"""Audits over raw lines: outcomes per file, late deliveries, repeated lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellsight.functions.parsing import kept_rows
from cellsight.schemas import BAD_TIME, KEPT, TOO_FEW_FIELDS

#: Delivered file names end in a 12-digit ``yyyyMMddHHmm`` window start before ``.json``.
FILE_WINDOW_PATTERN = r"([0-9]{12})\.json$"


def outcome(parsed: DataFrame) -> DataFrame:
    """Add ``outcome``: kept, too_few_fields or bad_time."""
    return parsed.withColumn("outcome", F.coalesce(F.col("reason"), F.lit(KEPT)))


def reject_counts_per_file(parsed: DataFrame) -> DataFrame:
    """Per delivered file: lines, kept, rejects by reason and the kept time range."""
    kept = F.col("reason").isNull()
    return parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(kept).alias("kept"),
        F.count_if(F.col("reason") == TOO_FEW_FIELDS).alias("too_few_fields"),
        F.count_if(F.col("reason") == BAD_TIME).alias("bad_time"),
        F.min(F.when(kept, F.col("lastTime"))).alias("min_time"),
        F.max(F.when(kept, F.col("lastTime"))).alias("max_time"),
    )


def outcome_counts(parsed: DataFrame) -> DataFrame:
    """Lines per outcome, with all three outcomes present (0 when absent)."""
    r = F.col("reason")
    return parsed.agg(
        F.count_if(r.isNull()).alias(KEPT),
        F.count_if(r == TOO_FEW_FIELDS).alias(TOO_FEW_FIELDS),
        F.count_if(r == BAD_TIME).alias(BAD_TIME),
    ).select(
        F.explode(
            F.array(
                *[F.struct(F.lit(k).alias("outcome"), F.col(k).alias("lines")) for k in (KEPT, TOO_FEW_FIELDS, BAD_TIME)]
            )
        ).alias("o")
    ).select("o.outcome", "o.lines")


def file_window_start(file_name) -> F.Column:
    """Epoch milliseconds (UTC) of the window start encoded in a file name, or null."""
    digits = F.regexp_extract(file_name, FILE_WINDOW_PATTERN, 1)
    instant = F.try_to_timestamp(F.concat(digits, F.lit("+0000")), F.lit("yyyyMMddHHmmZ"))
    return F.when(digits != "", F.unix_millis(instant))


def late_arrivals(parsed: DataFrame, late_after_ms: int = 3_600_000) -> DataFrame:
    """Per file: kept lines, lines older than the file window by over ``late_after_ms``."""
    kept = kept_rows(parsed, ["file_name", "lastTime"])
    with_window = kept.withColumn("window_start", file_window_start(F.col("file_name")))
    lateness = F.col("window_start") - F.col("lastTime")
    return with_window.groupBy("file_name", "window_start").agg(
        F.count(F.lit(1)).alias("kept"),
        F.count_if(lateness > late_after_ms).alias("late"),
        F.max(lateness).alias("max_lateness_ms"),
    )


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Non-empty line values delivered on two or more rows (exact comparison)."""
    return (
        lines.where(F.col("value") != "")
        .groupBy("value")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("file_name").alias("files"),
            F.min("file_name").alias("first_file"),
        )
        .where(F.col("copies") >= 2)
    )


def distinct_kept_lines(parsed: DataFrame) -> DataFrame:
    """One record per distinct kept line value (resends and repeats dropped)."""
    kept = kept_rows(parsed, ["value", "cgi", "lastTime", "phone"])
    return kept.dropDuplicates(["value"]).select("cgi", "lastTime", "phone")


def phone_counts(records: DataFrame) -> DataFrame:
    """Kept records per exact phone string."""
    return records.groupBy("phone").agg(F.count(F.lit(1)).alias("records"))


def delivery_gaps(lines: DataFrame, window_ms: int = 600_000) -> DataFrame:
    """Stretches of time for which a gateway delivered no file.

    Only first deliveries (``data-<gateway>-<time>``) count. Time runs from the
    earliest to the latest file of any gateway. A gap lies between two
    delivered windows of a gateway, or before its first or after its last one.
    Work after the first aggregation follows the number of files.
    """
    files = lines.where(F.col("file_name").startswith("data-")).select("file_name").distinct()
    start = F.floor(file_window_start(F.col("file_name")) / window_ms) * window_ms
    seen = files.select(F.split_part("file_name", F.lit("-"), F.lit(2)).alias("gateway"), start.alias("at")).where("at IS NOT NULL").distinct()
    first, final = seen.agg(F.min("at"), F.max("at")).first()
    edges = seen.select("gateway").distinct().withColumn("at", F.explode(F.array(F.lit(first) - window_ms, F.lit(final) + window_ms)))
    before = F.lag("at").over(Window.partitionBy("gateway").orderBy("at")) + window_ms
    gaps = seen.unionByName(edges).select("gateway", before.alias("gap_start"), F.col("at").alias("gap_end")).where("gap_end > gap_start")
    return gaps.withColumn("missing", ((F.col("gap_end") - F.col("gap_start")) / window_ms).cast("long"))
