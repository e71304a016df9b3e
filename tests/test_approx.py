"""Approximate queries stay within their stated error bounds of the exact answers."""

from pyspark.sql import functions as F

from cellsight.operators import approx, flows, sequences


def test_distinct_phones_estimate_within_bounds(spark, tables):
    s = spark.read.parquet(f"{tables}/sightings.parquet")
    est = {r.cgi: r.phones_estimate for r in approx.approx_distinct_phones_per_cell(s).collect()}
    exact = {r.cgi: r.phones for r in flows.cell_phone_totals(s).collect()}
    assert set(est) == set(exact)
    errs = []
    for cgi, n in exact.items():
        if n == 0:
            assert est[cgi] == 0
            continue
        err = abs(est[cgi] - n) / n
        assert err <= 0.10, (cgi, n, est[cgi])
        if n == 1:
            assert 0.9 <= est[cgi] <= 1.1
        errs.append(err)
    assert sum(errs) / len(errs) <= 0.02


def test_road_window_estimate_within_bounds(spark, tables):
    s = spark.read.parquet(f"{tables}/sightings.parquet")
    c = spark.read.parquet(f"{tables}/cell_sites.parquet")
    est = {(r.road_code, r.window_start): (r.records, r.phones_estimate) for r in approx.approx_road_window_phones(s, c).collect()}
    exact = {(r.road_code, r.window_start): (r.records, r.phones) for r in flows.road_window_counts(s, c).collect()}
    assert set(est) == set(exact)
    errs = []
    for k, (records, phones) in exact.items():
        assert est[k][0] == records
        if phones:
            errs.append(abs(est[k][1] - phones) / phones)
            assert errs[-1] <= 0.10
    assert sum(errs) / max(1, len(errs)) <= 0.02


def test_heavy_phones_report_exactly_the_heavy_ones(spark, tables):
    s = spark.read.parquet(f"{tables}/sightings.parquet")
    got = {r.phone: r.share_estimate for r in approx.heavy_phones(s).collect()}
    rows = s.where(F.col("phone").isNotNull())
    n = rows.count()
    shares = {r.phone: r["count"] / n for r in rows.groupBy("phone").count().collect()}
    for phone, share in shares.items():
        if share >= 0.001:
            assert phone in got
        if share < 0.0005:
            assert phone not in got
    for phone, est in got.items():
        assert abs(est - shares[phone]) <= 0.0001


def test_dwell_quantiles_have_valid_ranks(spark, tables):
    s = spark.read.parquet(f"{tables}/sightings.parquet")
    visits = sequences.phone_trajectory(s).withColumn("dwell", F.col("last_time") - F.col("first_time"))
    dwells = {}
    for r in visits.select("cgi", "dwell").collect():
        dwells.setdefault(r.cgi, []).append(r.dwell)
    for r in sequences.approx_dwell_quantiles(s).collect():
        values = sorted(dwells[r.cgi])
        n = len(values)
        assert r.visits == n
        for q, got in ((0.5, r.p50_dwell_ms), (0.9, r.p90_dwell_ms)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, (r.cgi, got)
            assert min(abs(rank - q * n) for rank in ranks) <= 0.01 * n + 1
