"""Report semantics on small invented observations, including odd rows."""

from cellsight.operators import reports

# Invented observations: repeated rows, a phone with two residency values, a null flag.
ROWS = [
    ("100000-1", "p1", 1, "Alpha", True),
    ("100000-1", "p2", 1, "Alpha", False),
    ("100000-1", "p2", 1, "Alpha", False),
    ("100000-1", "p3", 3, "Alpha", False),
    ("100000-2", "p1", 1, "Alpha", True),
    ("100000-2", "p4", None, None, None),
]
SCHEMA = "cgi string, phone string, origin_type int, origin_name string, is_resident boolean"


def test_distinct_and_additive_counts(spark):
    obs = spark.createDataFrame(ROWS, SCHEMA)
    distinct = {tuple(r[:3]): (r.users, r.nonresidents) for r in reports.origin_counts(obs).collect()}
    additive = {tuple(r[:3]): (r.users, r.nonresidents) for r in reports.origin_counts_additive(obs).collect()}
    assert distinct[("100000-1", 1, "Alpha")] == (2, 1)
    assert additive[("100000-1", 1, "Alpha")] == (3, 2)
    assert distinct[("100000-1", 3, "Alpha")] == (1, 1)
    assert distinct[("100000-2", 1, "Alpha")] == (1, 0)
    assert distinct[("100000-2", None, None)] == (1, 0)


def test_additive_equals_summed_single_reports(spark):
    obs = spark.createDataFrame(ROWS, SCHEMA)
    singles = reports.single_observation_reports(obs).fillna(0, ["nonresidents"])
    summed = singles.groupBy("cgi", "origin_type", "origin_name").sum("users", "nonresidents")
    a = sorted((tuple(r) for r in summed.collect()), key=repr)
    b = sorted((tuple(r) for r in reports.origin_counts_additive(obs).collect()), key=repr)
    assert a == b


def test_cell_report_shape(spark):
    obs = spark.createDataFrame(ROWS, SCHEMA)
    rep = {r.cgi: r for r in reports.cell_reports(obs).collect()}
    assert rep["100000-1"].phones == ["p1", "p2", "p3"]
    assert rep["100000-2"].phones == ["p1", "p4"]
    alpha = rep["100000-1"].origins["1-Alpha"]
    assert (alpha.origin_type, alpha.origin_name, alpha.users, alpha.nonresidents) == (1, "Alpha", 2, 1)
    assert set(rep["100000-2"].origins) == {"1-Alpha", "null-null"}


def test_cell_reports_agree_with_flat_counts(spark, tables):
    obs = spark.read.parquet(f"{tables}/observations.parquet")
    flat = {(r.cgi, f"{'null' if r.origin_type is None else r.origin_type}-{'null' if r.origin_name is None else r.origin_name}"): (r.users, r.nonresidents)
            for r in reports.origin_counts(obs).collect()}
    nested = {}
    for r in reports.cell_reports(obs).collect():
        for k, v in r.origins.items():
            nested[(r.cgi, k)] = (v.users, v.nonresidents)
        assert r.phones == sorted(set(r.phones))
    assert nested == flat


def test_nonresidents_never_exceed_users(spark, tables):
    obs = spark.read.parquet(f"{tables}/observations.parquet")
    bad = reports.origin_counts_rollup(obs).where("nonresidents > users").count()
    assert bad == 0
