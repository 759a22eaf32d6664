"""Learned groupings: the k-means result is a true fixpoint, the classifier meets its accuracy bar.

The feature vectors are rebuilt here in pandas from the long result, independently
of the Spark profile code.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from headway.operators import learning as L
from headway.operators.patterns import PATTERNS, hour_profiles
from headway.plans import arrivals as PA
from headway.plans import learning as PLN
from headway.session import checkpoint_dir
from headway.sources.tables import FULL_SPAN

SCALES = ["sf0.01", "odd"]


def _weekday_shares(long: pd.DataFrame) -> dict[str, np.ndarray]:
    wd = long[long.day_type == "weekday"]
    per_hour = wd.groupby(["source_name", "arrival_hour"]).n_arrivals.max().reset_index()
    per_hour["h"] = per_hour.arrival_hour.astype(int) % 24
    folded = per_hour.groupby(["source_name", "h"]).n_arrivals.sum()
    out = {}
    for name, g in folded.groupby(level=0):
        v = np.zeros(24)
        for (_, h), n in g.items():
            v[h] = n
        if v.sum() > 0:
            out[name] = v / v.sum()
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_clusters_are_a_kmeans_fixpoint(spark, data_root, scale):
    base = str(data_root / scale)
    k = 5
    long = PA.arrivals_per_hour(spark, base, period=FULL_SPAN).toPandas()
    vectors = _weekday_shares(long)
    got = PLN.profile_clusters(spark, base, k=k).toPandas().set_index("source_name")
    assert set(got.index) == set(vectors)

    n_distinct = len({tuple(np.round(v, 12)) for v in vectors.values()})
    clusters = sorted(got.cluster.unique())
    assert clusters == list(range(min(k, n_distinct)))

    centroids = {c: np.mean([vectors[s] for s in got.index[got.cluster == c]], axis=0) for c in clusters}
    for s, row in got.iterrows():
        d = {c: np.linalg.norm(vectors[s] - m) for c, m in centroids.items()}
        best = min(d.values())
        assert d[row.cluster] <= best + 1e-9
        assert row.cluster == min(c for c, x in d.items() if x <= best + 1e-9)
        assert row.distance == pytest.approx(d[row.cluster], abs=1e-9)


def test_clusters_keep_k_nonempty_when_vectors_allow(spark):
    # Made-up profiles for the test: three shapes, two operators each.
    rows = []
    for i, peak in enumerate([3, 3, 12, 12, 20, 20]):
        profile = [0] * 24
        profile[peak] = 10 + i
        profile[(peak + 1) % 24] = 5
        rows.append((f"op{i}", profile))
    vectors = L.share_vectors(
        spark.createDataFrame(
            [(n, "weekday", p) for n, p in rows], "source_name string, day_type string, profile array<bigint>"
        )
    )
    got = {r["source_name"]: r["cluster"] for r in L.kmeans_fixpoint(vectors, k=3).collect()}
    assert sorted(set(got.values())) == [0, 1, 2]
    assert got["op0"] == got["op1"] and got["op2"] == got["op3"] and got["op4"] == got["op5"]


def _latest_labels(labels: pd.DataFrame) -> dict[str, str]:
    latest = labels.sort_values(["name", "labelled_on", "pattern"], ascending=[True, False, True])
    return latest.drop_duplicates("name").set_index("name").pattern.to_dict()


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_classifier_meets_label_accuracy(spark, data_root, scale):
    base = data_root / scale
    long = PA.arrivals_per_hour(spark, str(base), period=FULL_SPAN).toPandas()
    labels = _latest_labels(pd.read_parquet(base / "pattern_labels.parquet"))
    got = PLN.pattern_classifier(spark, str(base)).toPandas().set_index("source_name")

    served = long[long.n_arrivals > 0].source_name.unique()
    names = long.drop_duplicates("source_name").set_index("source_name").name
    assert set(got.index) == set(long.source_name)
    assert set(served) <= set(got.index)
    assert got.predicted.isin(PATTERNS).all()
    for s, row in got.iterrows():
        assert row.label == labels.get(names[s]) or (row.label is None and names[s] not in labels)
    labelled = got[got.label.notna()]
    assert len(labelled) > 0
    assert (labelled.predicted == labelled.label).mean() >= 0.8


def test_classifier_predicts_held_out_operators(spark, data_root):
    """Trained on every other labelled operator, the tree beats always guessing the commonest label."""
    base = str(data_root / "sf0.1")
    checkpoint_dir(spark)
    p = PA._plan(spark, base, None, default=FULL_SPAN)
    features = L.classifier_features(hour_profiles(p.long()))
    labels = p.tables.pattern_labels()
    latest = labels.toPandas()
    names = sorted(_latest_labels(latest))
    held_out = set(names[1::2])
    train_labels = labels.where(~labels["name"].isin(list(held_out)))
    got = L.pattern_classifier(features, train_labels).toPandas()
    truth = _latest_labels(latest)
    named = features.select("source_name", "name").toPandas().set_index("source_name").name
    test = got[got.source_name.map(named).isin(held_out)]
    assert len(test) > 0
    expected = test.source_name.map(named).map(truth)
    accuracy = (test.predicted.values == expected.values).mean()
    commonest = pd.Series([truth[n] for n in names if n not in held_out]).mode()[0]
    baseline = (expected.values == commonest).mean()
    assert accuracy >= baseline
