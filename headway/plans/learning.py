"""Jobs for the learned groupings: profile clusters and the pattern classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from headway.operators import learning as L
from headway.operators.patterns import hour_profiles
from headway.plans.arrivals import _plan
from headway.session import checkpoint_dir
from headway.sources.tables import FULL_SPAN


def profile_clusters(spark: SparkSession, base: str, period=None, k: int = 5, seed: int = 11) -> DataFrame:
    """k-means clusters of the operators' weekday hour-share profiles over the span."""
    checkpoint_dir(spark)
    p = _plan(spark, base, period, default=FULL_SPAN)
    return L.kmeans_fixpoint(L.share_vectors(hour_profiles(p.long())), k=k, seed=seed)


def pattern_classifier(spark: SparkSession, base: str, period=None) -> DataFrame:
    """Hand-labelled service patterns learned from hour profiles, predicted for every operator."""
    checkpoint_dir(spark)
    p = _plan(spark, base, period, default=FULL_SPAN)
    features = L.classifier_features(hour_profiles(p.long()))
    return L.pattern_classifier(features, p.tables.pattern_labels())
