"""Golden cases and properties of the lenient line parser."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from cellsight.functions.parsing import parse_lines

# Made-up probe lines covering each parsing rule: [case, line, expected record or reject reason].
GOLDEN = [
    ["well_formed", "x,00000000001,x,x,x,x,x,x,x,2017-08-07 10:20:30,100000-1", ["100000-1", 1502101230000, "00000000001"]],
    ["exact_duplicate", "x,00000000001,x,x,x,x,x,x,x,2017-08-07 10:20:30,100000-1", ["100000-1", 1502101230000, "00000000001"]],
    ["extra_fields", "x,00000000001,x,x,x,x,x,x,x,2017-08-07 10:20:30,100000-2,y,z", ["100000-2", 1502101230000, "00000000001"]],
    ["spaces_kept", "x, 00000000001,x,x,x,x,x,x,x, 2017-08-07 10:20:30, 100000-1", [" 100000-1", 1502101230000, " 00000000001"]],
    ["empty_phone", "x,,x,x,x,x,x,x,x,2017-08-07 10:20:30,100000-1", ["100000-1", 1502101230000, ""]],
    ["empty_cell_mid", "x,00000000002,x,x,x,x,x,x,x,2017-08-07 10:20:30,,y", ["", 1502101230000, "00000000002"]],
    ["unpadded_time", "x,00000000002,x,x,x,x,x,x,x,2017-8-7 1:2:3,100000-2", ["100000-2", 1502067723000, "00000000002"]],
    ["fraction_suffix", "x,00000000002,x,x,x,x,x,x,x,2017-08-07 10:20:30.999,100000-2", ["100000-2", 1502101230000, "00000000002"]],
    ["offset_suffix", "x,00000000002,x,x,x,x,x,x,x,2017-08-07 10:20:30+08:00,100000-2", ["100000-2", 1502101230000, "00000000002"]],
    ["day_rollover", "x,00000000003,x,x,x,x,x,x,x,2017-02-30 00:00:00,100001-1", ["100001-1", 1488412800000, "00000000003"]],
    ["full_rollover", "x,00000000003,x,x,x,x,x,x,x,2017-13-01 25:61:61,100001-1", ["100001-1", 1514858521000, "00000000003"]],
    ["at_threshold", "x,00000000004,x,x,x,x,x,x,x,1970-01-01 00:00:01,100001-1", ["100001-1", 1000, "00000000004"]],
    ["over_threshold", "x,00000000004,x,x,x,x,x,x,x,1970-01-01 00:00:02,100001-1", ["100001-1", 2000, "00000000004"]],
    ["before_epoch", "x,00000000004,x,x,x,x,x,x,x,1969-12-31 23:59:59,100001-1", ["100001-1", -1000, "00000000004"]],
    ["blank", "", "too_few_fields"],
    ["ten_fields", "x,00000000001,x,x,x,x,x,x,x,2017-08-07 10:20:30", "too_few_fields"],
    ["empty_cell_last", "x,00000000001,x,x,x,x,x,x,x,2017-08-07 10:20:30,,,", "too_few_fields"],
    ["header", "id,phone,a,b,c,d,e,f,g,time,cgi", "bad_time"],
    ["iso_separator", "x,00000000001,x,x,x,x,x,x,x,2017-08-07T10:20:30,100000-1", "bad_time"],
    ["no_seconds", "x,00000000001,x,x,x,x,x,x,x,2017-08-07 10:20,100000-1", "bad_time"],
    ["quoted_comma", 'x,00000000001,"a,b",x,x,x,x,x,x,2017-08-07 10:20:30,100000-1', "bad_time"],
    ["digit_after_seconds", "x,1,x,x,x,x,x,x,x,2017-08-07 10:20:30123,100000-1", "bad_time"],
    ["long_seconds_roll_over", "x,1,x,x,x,x,x,x,x,2017-08-07 10:20:301,100000-1", ["100000-1", 1502101501000, "1"]],
    ["tab_after_separator", "x,1,x,x,x,x,x,x,x,2017-08-07 \t10:\t20:30,100000-1", ["100000-1", 1502101230000, "1"]],
    ["month_zero", "x,1,x,x,x,x,x,x,x,2017-00-01 00:00:00,c", ["c", 1480550400000, "1"]],
]


def _lines(spark, values):
    return spark.createDataFrame([(f"f{i}", i, v) for i, v in enumerate(values)], "file_name string, line_no bigint, value string")


def test_golden_lines(spark):
    rows = parse_lines(_lines(spark, [g[1] for g in GOLDEN])).orderBy("line_no").collect()
    for (case, _, expected), row in zip(GOLDEN, rows):
        if isinstance(expected, str):
            assert row.reason == expected, case
            assert (row.cgi, row.lastTime, row.phone) == (None, None, None), case
        else:
            assert row.reason is None, case
            assert [row.cgi, row.lastTime, row.phone] == expected, case


def test_golden_counts(spark):
    parsed = parse_lines(_lines(spark, [g[1] for g in GOLDEN[:21]]))
    counts = {r.reason: r["count"] for r in parsed.groupBy("reason").count().collect()}
    assert counts == {None: 14, "too_few_fields": 3, "bad_time": 4}


def test_zone_parameter(spark):
    line = "x,1,x,x,x,x,x,x,x,2024-03-05 08:00:00,c"
    utc = parse_lines(_lines(spark, [line])).first().lastTime
    shanghai = parse_lines(_lines(spark, [line]), zone="Asia/Shanghai").first().lastTime
    assert utc - shanghai == 8 * 3_600_000


def test_independent_of_session_zone(spark):
    lines = _lines(spark, [g[1] for g in GOLDEN])
    before = parse_lines(lines).orderBy("line_no").collect()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = parse_lines(lines).orderBy("line_no").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("0123456789-:, .Tx\t")), max_size=60), min_size=1, max_size=20))
def test_never_raises_and_accounts_for_every_line(spark, values):
    parsed = parse_lines(_lines(spark, values))
    rows = parsed.collect()
    assert len(rows) == len(values)
    for r in rows:
        assert (r.reason is None) == (r.lastTime is not None)


@settings(max_examples=20, deadline=None)
@given(
    st.integers(1000, 9999), st.integers(0, 40), st.integers(0, 60), st.integers(0, 30), st.integers(0, 70), st.integers(0, 70)
)
def test_rollover_matches_calendar_arithmetic(spark, y, mo, d, h, mi, s):
    line = f"x,p,x,x,x,x,x,x,x,{y}-{mo}-{d} {h}:{mi}:{s},c"
    got = parse_lines(_lines(spark, [line])).first().lastTime
    # Expected value: 1 January of the year, plus month-1 months, then days, hours, minutes, seconds.
    months = y * 12 + (mo - 1)
    first = dt.datetime(months // 12, months % 12 + 1, 1) if 1 <= months // 12 <= 9999 else None
    if first is None:
        return
    want = first + dt.timedelta(days=d - 1, hours=h, minutes=mi, seconds=s)
    epoch = dt.datetime(1970, 1, 1)
    assert got == int((want - epoch).total_seconds()) * 1000
