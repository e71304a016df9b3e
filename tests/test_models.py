"""Learned outputs: held-out accuracy of the residency model, shape of the clusters."""

from cellsight.operators.ml import cell_visitor_clusters
from cellsight.plans import movement_jobs


def _auc(pairs):
    pos = [s for s, y in pairs if y]
    neg = [s for s, y in pairs if not y]
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    return wins / (len(pos) * len(neg))


def test_residency_classifier_holdout_auc(spark, tables):
    out = movement_jobs.residency_classifier(spark, tables).collect()
    assert out
    assert all(r.phone[-1] in "05" for r in out)
    assert all(0.0 <= r.score <= 1.0 for r in out)
    assert len({r.phone for r in out}) == len(out)
    assert _auc([(r.score, r.label) for r in out]) >= 0.75


def test_cell_clusters_cover_every_cell_once(spark, tables):
    out = movement_jobs.cell_visitor_clusters(spark, tables)
    rows = out.collect()
    assert len({r.cgi for r in rows}) == len(rows)
    assert {r.cluster for r in rows} <= set(range(6))


def test_cells_with_like_visitors_share_a_cluster(spark):
    """Half of the cells have local visitors by day, half foreign ones by night; how busy they are varies and tells nothing."""
    observed, seen = [], []
    for cell in range(20):
        foreign = cell % 2 == 1
        for visitor in range(5 + 10 * (cell % 3)):
            phone = f"{cell}-{visitor}"
            if cell < 18:  # nothing is known of the last two cells' visitors but when they come
                observed += [(str(cell), phone, 4 if foreign else 1, "x", not foreign)] * (1 + visitor % 3)
            seen += [(str(cell), (2 if foreign else 13) * 3_600_000 + i, phone) for i in range(1 + cell)]
    observations = spark.createDataFrame(observed, "cgi string, phone string, origin_type int, origin_name string, is_resident boolean")
    found = cell_visitor_clusters(observations, spark.createDataFrame(seen, "cgi string, lastTime long, phone string"), k=2).collect()
    clusters = {int(r.cgi): r.cluster for r in found}
    assert len(clusters) == 20 and clusters[0] != clusters[1]
    assert all(cluster == clusters[cell % 2] for cell, cluster in clusters.items())
    assert next(r for r in found if r.cgi == "19").nonresident_share is None
