"""Lenient parsing of raw probe lines into records.

A probe line holds comma-separated fields with no quoting. Zero-based field 1
is the phone, field 9 the wall-clock time ``yyyy-MM-dd HH:mm:ss`` and field 10
the cell. Parsing follows the lenient rules the probe pipeline has always
used:

* the line is split at every comma and empty fields at the end are dropped;
  fewer than 11 fields remain -> ``too_few_fields``;
* the time field must start with the pattern below; anything after the
  seconds is ignored, and out-of-range parts roll over (30 February is
  1 March, hour 25 is 01:00 the next day);
* otherwise the line is rejected as ``bad_time``;
* phone and cell are kept exactly as written, spaces included.

Everything here is a built-in column expression, so parsing runs inside
whole-stage code generation with no Python in the data path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellsight.schemas import BAD_TIME, TOO_FEW_FIELDS

#: Smallest number of fields a usable line has.
MIN_FIELDS = 11
#: Zero-based positions of phone, time and cell.
PHONE_FIELD = 1
TIME_FIELD = 9
CELL_FIELD = 10

#: Accepted start of the time field: optional spaces or tabs, a 4-digit year,
#: '-', a 1-4 digit month, '-', a 1-4 digit day, one space, then 1-4 digit hour,
#: minute and second joined by ':', with optional spaces or tabs after each
#: separator, and no further digit right after the seconds.
TIME_PATTERN = (
    r"^[ \t]*([0-9]{4})-[ \t]*([0-9]{1,4})-[ \t]*([0-9]{1,4}) "
    r"[ \t]*([0-9]{1,4}):[ \t]*([0-9]{1,4}):[ \t]*([0-9]{1,4})(?![0-9])"
)

MS_PER_DAY = 86_400_000


def split_fields(value: Column) -> Column:
    """Split at every comma and drop the empty fields at the end."""
    return F.split(F.rtrim(value, F.lit(",")), ",")


def _epoch_millis(parts: Column, zone: str) -> Column:
    """Epoch milliseconds of six numeric strings: year, month, day, hour, minute, second."""

    def part(i: int) -> Column:
        return F.get(parts, i).cast("long")

    first_of_month = F.add_months(F.make_date(part(0).cast("int"), F.lit(1), F.lit(1)), (part(1) - 1).cast("int"))
    wall_ms = (
        F.unix_date(first_of_month).cast("long") * MS_PER_DAY
        + (part(2) - 1) * MS_PER_DAY
        + part(3) * 3_600_000
        + part(4) * 60_000
        + part(5) * 1_000
    )
    if zone.upper() not in ("UTC", "Z", "ETC/UTC", "GMT"):
        wall_ms = F.unix_millis(F.to_utc_timestamp(F.timestamp_millis(wall_ms), zone))
    return wall_ms


def _time_numbers(matched: Column) -> Column:
    """The six numbers of a matched time prefix, without a second regular expression."""
    return F.split(F.trim(F.translate(matched, "-:\t", "   ")), " +")


def parse_lines(lines: DataFrame, zone: str = "UTC", value_col: str = "value") -> DataFrame:
    """Add ``cgi``, ``lastTime``, ``phone`` and ``reason`` to every raw line.

    Kept lines have a null ``reason``; rejected lines have a reason and null
    record columns. The input columns are kept in front.

    The work is staged so that each intermediate value (the field array,
    the matched time text, its numbers) is its own projected column that
    later steps reference: the optimizer keeps a projection separate rather
    than copy an expensive expression into several consumers, so the split
    and the regular expression run once per line.
    """
    cols = [F.col(c) for c in lines.columns]
    staged = lines.select(*cols, split_fields(F.col(value_col)).alias("_fields"))
    staged = staged.select(
        *cols,
        F.size("_fields").alias("_n"),
        F.get("_fields", PHONE_FIELD).alias("_phone"),
        F.get("_fields", TIME_FIELD).alias("_time"),
        F.get("_fields", CELL_FIELD).alias("_cell"),
    )
    staged = staged.select(
        *cols, "_n", "_phone", "_cell",
        F.when(F.col("_n") >= MIN_FIELDS, F.regexp_extract("_time", TIME_PATTERN, 0)).alias("_matched"),
    )
    staged = staged.select(
        *cols, "_n", "_phone", "_cell", "_matched",
        F.when(F.col("_matched") != "", _time_numbers(F.col("_matched"))).alias("_numbers"),
    )
    staged = staged.select(
        *cols, "_phone", "_cell",
        (
            F.when(F.col("_n") < MIN_FIELDS, F.lit(TOO_FEW_FIELDS))
            .when(F.col("_matched") == "", F.lit(BAD_TIME))
        ).alias("reason"),
        _epoch_millis(F.col("_numbers"), zone).alias("_ms"),
    )
    kept = F.col("reason").isNull()
    return staged.select(
        *cols,
        F.when(kept, F.col("_cell")).alias("cgi"),
        F.when(kept, F.col("_ms")).alias("lastTime"),
        F.when(kept, F.col("_phone")).alias("phone"),
        "reason",
    )


def rows_where(parsed: DataFrame, condition, columns: list[str]) -> DataFrame:
    """Rows of ``parsed`` meeting ``condition`` (a function of a struct of ``columns``).

    Expressed as a generator that emits zero or one row per line rather than
    a filter: the optimizer pushes filters below projections by copying the
    projected expressions into the filter, which would run the whole parse
    twice per line; a generator stays on top of the parse.
    """
    row = F.struct(*[F.col(c) for c in columns])
    return parsed.select(F.inline(F.filter(F.array(row), condition)))


def kept_records(parsed: DataFrame) -> DataFrame:
    """Records of the lines that parsed, in ``cgi, lastTime, phone`` order."""
    return rows_where(parsed, lambda r: r["reason"].isNull(), ["cgi", "lastTime", "phone", "reason"]).select(
        "cgi", "lastTime", "phone"
    )


def kept_rows(parsed: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns of the kept lines."""
    return rows_where(parsed, lambda r: r["reason"].isNull(), [*columns, "reason"]).select(*columns)


def rejected_rows(parsed: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns (and ``reason``) of the rejected lines."""
    return rows_where(parsed, lambda r: r["reason"].isNotNull(), [*columns, "reason"]).select(*columns, "reason")
