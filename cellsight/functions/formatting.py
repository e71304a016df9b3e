"""Text forms of records and report keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def output_line(phone: Column, last_time: Column) -> Column:
    """``phone, lastTime`` as one text line; a null part is written ``null``."""
    return F.format_string("%s, %d", phone, last_time)


def origin_key(origin_type: Column, origin_name: Column) -> Column:
    """Report map key: type in decimal, a hyphen, the name (null parts as ``null``)."""
    return F.concat(
        F.coalesce(origin_type.cast("string"), F.lit("null")),
        F.lit("-"),
        F.coalesce(origin_name, F.lit("null")),
    )


def nonresident_flag(is_resident: Column) -> Column:
    """0 for a resident, 1 for a non-resident, null when unknown."""
    return F.when(is_resident, F.lit(0)).when(~is_resident, F.lit(1))
