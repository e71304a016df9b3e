"""Learned views of phones and cells, built with Spark ML.

Features are aggregated per phone or per cell with ordinary group-bys; the
models (logistic regression, k-means) train distributed on those feature
rows.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORIGIN_TYPES = [1, 2, 3, 4]


def residency_labels(observations: DataFrame) -> DataFrame:
    """Majority vote of a phone's non-null ``is_resident`` values; ties give no label."""
    votes = observations.where(F.col("is_resident").isNotNull()).groupBy("phone").agg(
        F.count_if(F.col("is_resident")).alias("yes"), F.count_if(~F.col("is_resident")).alias("no")
    )
    return votes.where(F.col("yes") != F.col("no")).select("phone", (F.col("yes") > F.col("no")).alias("label"))


def phone_features(sightings: DataFrame, observations: DataFrame, cells: DataFrame) -> DataFrame:
    """Per-phone movement and origin features (never the residency flag)."""
    roads = cells.select("cgi", F.col("road_code").isNotNull().alias("on_road"))
    s = sightings.where(F.col("phone").isNotNull() & F.col("lastTime").isNotNull()).join(roads, "cgi", "left")
    hour = F.floor(F.pmod(F.col("lastTime"), F.lit(86_400_000)) / 3_600_000)
    moving = s.groupBy("phone").agg(
        F.log1p(F.count(F.lit(1))).alias("log_sightings"),
        F.log1p(F.count_distinct("cgi")).alias("log_cells"),
        F.count_distinct(F.floor(F.col("lastTime") / 86_400_000)).alias("days"),
        F.avg(((hour < 6) | (hour >= 22)).cast("double")).alias("night_share"),
        F.avg(F.coalesce(F.col("on_road"), F.lit(False)).cast("double")).alias("road_share"),
    )
    ot = F.col("origin_type")
    origins = observations.groupBy("phone").agg(
        F.log1p(F.count(F.lit(1))).alias("log_obs"),
        F.count_distinct("origin_name").alias("origin_names"),
        *[F.avg((ot == t).cast("double")).alias(f"type{t}_share") for t in ORIGIN_TYPES],
        F.avg((~ot.isin(ORIGIN_TYPES) | ot.isNull()).cast("double")).alias("other_type_share"),
    )
    feats = origins.join(moving, "phone", "full_outer")
    return feats.na.fill(0.0)


FEATURE_COLUMNS = [
    "log_obs", "origin_names", "type1_share", "type2_share", "type3_share", "type4_share", "other_type_share",
    "log_sightings", "log_cells", "days", "night_share", "road_share",
]


def is_holdout(phone_col) -> F.Column:
    """Held-out phones: those whose last character is 0 or 5."""
    return F.substring(phone_col, -1, 1).isin("0", "5")


def _scaled(cols: list[str], std: list[float]) -> list[F.Column]:
    return [F.col(c) / F.lit(deviation) if deviation > 0 else F.lit(0.0) for c, deviation in zip(cols, std)]


def residency_classifier(sightings: DataFrame, observations: DataFrame, cells: DataFrame) -> DataFrame:
    """Train on labelled phones outside the holdout; score the labelled holdout phones.

    Training is distributed (Spark ML). Scoring applies the fitted
    coefficients as an ordinary column expression, so tasks carry a dozen
    numbers instead of a serialized model and stay in generated code.
    """
    labels = residency_labels(observations)
    data = phone_features(sightings, observations, cells).join(labels, "phone")
    data = data.withColumn("y", F.col("label").cast("double"))
    train = data.where(~is_holdout(F.col("phone")))
    test = data.where(is_holdout(F.col("phone")))
    assembled = VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="raw").transform(train)
    scaler = StandardScaler(inputCol="raw", outputCol="features").fit(assembled)
    model = LogisticRegression(featuresCol="features", labelCol="y", maxIter=50, regParam=0.01).fit(
        scaler.transform(assembled)
    )
    weights = model.coefficients.toArray().tolist()
    margin = F.lit(float(model.intercept))
    for w, x in zip(weights, _scaled(FEATURE_COLUMNS, scaler.std.toArray().tolist())):
        margin = margin + F.lit(float(w)) * x
    score = F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))
    return test.select("phone", "label", score.alias("score"))


def cell_profiles(observations: DataFrame, sightings: DataFrame) -> DataFrame:
    """Each cell's visitors by origin, residency and quarter of the day, as shares.

    A visitor counts once, however often they were seen. Shares are null where nothing is known: a cell without
    observations isn't one without foreign visitors.
    """
    visitors = observations.where("cgi IS NOT NULL AND phone IS NOT NULL").groupBy("cgi", "phone").agg(
        *[F.max((F.col("origin_type") == t).cast("int")).alias(f"type{t}") for t in ORIGIN_TYPES],
        F.max((~F.col("is_resident")).cast("int")).alias("nonresident"),
    )
    mix = visitors.groupBy("cgi").agg(*[F.avg(c).alias(f"{c}_share") for c in visitors.columns[2:]])
    quarter = F.floor(F.pmod(F.col("lastTime"), F.lit(86_400_000)) / 21_600_000)
    known = sightings.where("cgi IS NOT NULL AND phone IS NOT NULL AND lastTime IS NOT NULL")
    seen = known.select("cgi", "phone", quarter.alias("quarter")).distinct()
    daily = seen.groupBy("cgi").agg(*[F.avg((F.col("quarter") == q).cast("int")).alias(f"quarter{q}_share") for q in range(4)])
    return mix.join(daily, "cgi", "full_outer")


PROFILE_COLUMNS = [
    "type1_share", "type2_share", "type3_share", "type4_share", "nonresident_share",
    "quarter0_share", "quarter1_share", "quarter2_share", "quarter3_share",
]


def cell_visitor_clusters(observations: DataFrame, sightings: DataFrame, k: int = 6, seed: int = 7) -> DataFrame:
    """k-means clusters of cells by the make-up of their visitors; returns the profile and ``cluster``.

    k-means trains distributed; each cell is then assigned to its nearest
    centre with plain column arithmetic. An unknown share counts as the mean
    of all cells, so that it pulls a cell nowhere.
    """
    profiles = cell_profiles(observations, sightings)
    statistics = [f(c).alias(f"{f.__name__}_{c}") for f in (F.mean, F.stddev) for c in PROFILE_COLUMNS]
    found = [x or 0.0 for x in profiles.agg(*statistics).first()]
    scaled = [
        F.coalesce((F.col(c) - mean) / (deviation or 1.0), F.lit(0.0))
        for c, mean, deviation in zip(PROFILE_COLUMNS, found, found[len(PROFILE_COLUMNS) :])
    ]
    points = profiles.select("cgi", *[x.alias(c) for c, x in zip(PROFILE_COLUMNS, scaled)])
    features = VectorAssembler(inputCols=PROFILE_COLUMNS, outputCol="features").transform(points)
    model = KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed).fit(features)
    candidates = []
    for idx, centre in enumerate(model.clusterCenters()):
        distance = sum(((x - float(c)) * (x - float(c)) for x, c in zip(scaled, centre)), F.lit(0.0))
        candidates.append(F.struct(distance.alias("d"), F.lit(idx).alias("cluster")))
    nearest = F.least(*candidates) if len(candidates) > 1 else candidates[0]
    return profiles.select("cgi", nearest.getField("cluster").cast("int").alias("cluster"), *PROFILE_COLUMNS)
