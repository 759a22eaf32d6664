"""Learned groupings of hour profiles: k-means clusters and a pattern classifier.

Both work on one 24- or 48-entry feature vector per operator, so the model inputs
are small (operators, not rows); the heavy part is the profile computation, which
runs as ordinary Spark aggregations before them.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headway.functions import profile as P
from headway.functions.calendar import WEEKDAY, WEEKEND
from headway.operators.patterns import PatternRules, latest_labels, operator_day_types, pattern_label


def share_vectors(profiles: DataFrame) -> DataFrame:
    """(source_name, v): weekday profile divided by its total, for operators with weekday arrivals."""
    wd = profiles.where(F.col("day_type") == WEEKDAY).select("source_name", "profile")
    total = P.total(F.col("profile")).cast("double")
    return wd.where(P.total(F.col("profile")) > 0).select(
        "source_name", F.transform("profile", lambda x: x.cast("double") / total).alias("v")
    )


def _sq_distance(v: Column, c: Column) -> Column:
    return F.aggregate(F.zip_with(v, c, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, x: s + x)


def _assign(vectors: DataFrame, centroids: list[list[float]]) -> DataFrame:
    """Nearest centroid per vector (ties to the lower cluster number), as literal arrays.

    The centroids (k x 24 numbers) travel inside the expression, so no join is needed.
    """
    cents = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centroids])
    dists = F.transform(cents, lambda c: _sq_distance(F.col("v"), c))
    best = F.array_min(dists)
    return vectors.select(
        "source_name",
        "v",
        (F.array_position(dists, best) - 1).cast("int").alias("cluster"),
        F.sqrt(best).alias("distance"),
    )


def _means(assigned: DataFrame, k: int, dim: int) -> dict[int, list[float]]:
    """Centroid (component means) of each non-empty cluster; k rows reach the driver."""
    aggs = [F.avg(F.col("v")[i]).alias(f"m{i}") for i in range(dim)]
    rows = assigned.groupBy("cluster").agg(*aggs).collect()
    return {r["cluster"]: [r[f"m{i}"] for i in range(dim)] for r in rows}


def kmeans_fixpoint(vectors: DataFrame, k: int = 5, seed: int = 11) -> DataFrame:
    """k-means clusters that are a fixpoint: nearest-centroid assignment, centroids = means.

    Seeded by Spark ML's k-means (k-means|| initialisation and Lloyd iterations), then
    refined with exact Lloyd rounds until no centroid changes, however many that takes
    (a state that recurs without being a fixpoint is an error). An empty cluster is
    reseeded with the vector farthest from its centroid, so none stays empty when at
    least ``k`` distinct vectors exist. Returns (source_name, cluster, distance).

    The vectors (one per operator) are checkpointed to the session's checkpoint
    folder first, so each round reads them instead of recomputing the profiles.
    """
    dim = P.HOURS
    vectors = vectors.checkpoint(eager=True)
    n_distinct = vectors.select("v").distinct().count()
    k_eff = max(1, min(k, n_distinct))
    model = KMeans(k=k_eff, seed=seed, maxIter=50, tol=0.0, featuresCol="f").fit(
        vectors.select(array_to_vector("v").alias("f"))
    )
    centroids = [list(map(float, c)) for c in model.clusterCenters()]
    while len(centroids) < k_eff:
        centroids.append(centroids[-1])

    previous, seen = None, set()
    while True:
        assigned = _assign(vectors, centroids)
        means = _means(assigned, k_eff, dim)
        missing = [c for c in range(k_eff) if c not in means]
        if missing:
            far = assigned.orderBy(F.desc("distance"), "source_name").limit(len(missing)).select("v").collect()
            for c, r in zip(missing, far):
                means[c] = list(r["v"])
        new_centroids = [means[c] for c in range(k_eff)]
        current = tuple(tuple(round(x, 12) for x in c) for c in new_centroids)
        if current == previous:
            break
        if current in seen:
            raise RuntimeError("k-means returns to an earlier state, so it has no fixpoint here")
        seen.add(current)
        previous = current
        centroids = new_centroids
    return _assign(vectors, centroids).select("source_name", "cluster", "distance")


def classifier_features(profiles: DataFrame, rules: PatternRules = PatternRules()) -> DataFrame:
    """(source_name, name, features, rule_pattern) from weekday and weekend hour profiles.

    Features: the 24 weekday hour shares, the 24 weekend shares (of the weekday total),
    served-hour counts, the mean-to-peak ratio and the weekend-to-weekday ratio.
    """
    both = operator_day_types(profiles)
    zeros = F.array_repeat(F.lit(0).cast("bigint"), P.HOURS)
    wd = F.coalesce(F.col(WEEKDAY), zeros)
    we = F.coalesce(F.col(WEEKEND), zeros)
    wd_total = P.total(wd).cast("double")
    we_total = P.total(we).cast("double")
    denom = F.greatest(wd_total, F.lit(1.0))
    feats = F.concat(
        F.transform(wd, lambda x: x.cast("double") / denom),
        F.transform(we, lambda x: x.cast("double") / F.greatest(we_total, F.lit(1.0))),
        F.array(
            P.count_where(wd, lambda x: x > 0).cast("double") / F.lit(24.0),
            P.count_where(we, lambda x: x > 0).cast("double") / F.lit(24.0),
            F.coalesce(F.try_divide(wd_total / F.lit(24.0), F.array_max(wd).cast("double")), F.lit(0.0)),
            F.coalesce(F.try_divide(we_total, wd_total), F.lit(0.0)),
            (P.band_sum(wd, *rules.midday_window).cast("double") / denom),
        ),
    )
    return both.select(
        "source_name",
        "name",
        array_to_vector(feats).alias("features"),
        pattern_label(wd, P.total(we), rules).alias("rule_pattern"),
    )


def pattern_classifier(features: DataFrame, labels: DataFrame, seed: int = 5) -> DataFrame:
    """Learn hand labels from profile features and predict a pattern for every operator.

    Labels are each name's latest hand label, matched on the cleaned name. A decision
    tree (Spark ML) is trained on the labelled operators; without any label the
    rule-based pattern is given instead. Uses the session's checkpoint folder.
    """
    # One row per operator: checkpointed so the fitting passes (indexer, one per tree
    # level) read these rows instead of recomputing the profiles from the stop times.
    features = features.checkpoint(eager=True)
    lab = latest_labels(labels)
    data = features.join(lab, "name", "left")
    train = data.where(F.col("label").isNotNull())
    indexer = StringIndexer(inputCol="label", outputCol="y", handleInvalid="keep")
    tree = DecisionTreeClassifier(labelCol="y", featuresCol="features", maxDepth=5, seed=seed)
    if train.limit(1).count() == 0:
        return data.select("source_name", "label", F.col("rule_pattern").alias("predicted"))
    fitted = Pipeline(stages=[indexer, tree]).fit(train)
    labels_seen = fitted.stages[0].labels
    back = IndexToString(inputCol="prediction", outputCol="predicted_label", labels=labels_seen)
    scored = back.transform(fitted.transform(data.withColumn("label", F.coalesce("label", F.lit(labels_seen[0])))))
    out = scored.select(
        "source_name",
        "name",
        F.col("predicted_label"),
        F.col("rule_pattern"),
    ).join(lab, "name", "left")
    return out.select(
        "source_name",
        "label",
        F.coalesce(F.col("predicted_label"), F.col("rule_pattern")).alias("predicted"),
    )

