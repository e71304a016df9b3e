"""Edge cases of the record operators on small invented rows, odd ones included."""

from cellsight.operators import records as rec

# Invented records: a null cell, a padded cell, a null phone, a repeated row.
ROWS = [
    ("518207-2", 1_709_856_000_001, "p1"),
    ("518207-2", 1_709_856_000_001, "p1"),
    (" 518207-2", 1_709_856_000_002, "p2"),
    (None, 1_709_856_000_003, "p3"),
    ("007", None, None),
]
SCHEMA = "cgi string, lastTime bigint, phone string"


def _count(df):
    return df.count()


def test_empty_and_null_watchlists(spark):
    r = spark.createDataFrame(ROWS, SCHEMA)
    assert _count(rec.watchlist_join(r, [])) == 0
    assert _count(rec.watchlist_join(r, [None])) == 0
    empty = spark.createDataFrame([], "cgi string")
    assert _count(rec.watchlist_join(r, empty)) == 0
    nulls = spark.createDataFrame([(None,)], "cgi string")
    assert _count(rec.watchlist_join(r, nulls)) == 0


def test_inner_and_semi_semantics(spark):
    r = spark.createDataFrame(ROWS, SCHEMA)
    listed = spark.createDataFrame([("518207-2",), ("518207-2",), ("007",)], "cgi string")
    assert _count(rec.watchlist_join(r, listed)) == 5  # two records x two entries, plus 007
    assert _count(rec.watchlist_join(r, listed, semi=True)) == 3
    assert _count(rec.watchlist_join(r, [" 518207-2"])) == 1  # padded cells match only exactly


def test_phone_and_time_filters(spark):
    r = spark.createDataFrame(ROWS, SCHEMA)
    assert _count(rec.phone_filter(r, "p1")) == 2
    assert _count(rec.phone_filter(r, " p1")) == 0
    assert _count(rec.after_threshold(r, 1_709_856_000_001)) == 2  # strictly after; null time dropped
    assert _count(rec.time_range_filter(r, 1_709_856_000_001, 1_709_856_000_003)) == 3


def test_output_lines_write_nulls(spark):
    r = spark.createDataFrame(ROWS, SCHEMA)
    lines = sorted(x.value for x in rec.format_output_lines(r).collect())
    assert "null, null" in lines and "p1, 1709856000001" in lines
