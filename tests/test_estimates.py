"""Estimates against exact brute-force answers computed outside Spark.

Each estimate has an error bound: distinct counts within 5% of the exact count,
quantiles within one percentile of rank, the sampled arrivals exact at a full sample
and within a few standard errors at a 10% sample.
"""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd
import pytest

from headway.plans import arrivals as PA
from headway.plans import snapshots as PS
from headway.sources.tables import DEFAULT_WEEK

SCALES = ["sf0.01", "odd"]


def _frame(base, table: str) -> pd.DataFrame:
    return duckdb.sql(f"SELECT * FROM read_parquet('{base}/{table}.parquet')").df()


def _named_stop_times(base) -> pd.DataFrame:
    """Stop times of the default week, once per name that the same day's trips give the feed."""
    lo, hi = (pd.Timestamp(d) for d in DEFAULT_WEEK)
    st = _frame(base, "stop_times")
    tr = _frame(base, "trips")
    st = st[(st.service_date >= lo) & (st.service_date <= hi)].copy()
    tr = tr[(tr.service_date >= lo) & (tr.service_date <= hi) & tr.name.notna()]
    names = tr[["service_date", "feed_key", "name"]].drop_duplicates()
    # pandas merges NULL keys with each other, which is the null-safe match wanted here.
    return st.merge(names, on=["service_date", "feed_key"], how="inner")


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_stops_within_five_percent(spark, data_root, scale):
    base = data_root / scale
    exact = _named_stop_times(base).groupby("name").stop_id.nunique()
    est = {r["name"]: r["est_stops"] for r in PS.approx_distinct_stops(spark, str(base)).collect()}
    assert set(est) == set(exact.index)
    for name, n in exact.items():
        assert abs(est[name] - n) <= 0.05 * n, (name, est[name], n)


@pytest.mark.parametrize("scale", SCALES)
def test_trip_days_within_five_percent(spark, data_root, scale):
    base = data_root / scale
    named = _named_stop_times(base)
    exact = named.groupby("name").apply(
        lambda g: len(g[["service_date", "trip_id"]].drop_duplicates()), include_groups=False
    )
    est = {r["name"]: r["est_trips"] for r in PS.approx_trip_days(spark, str(base)).collect()}
    totals = {r["name"]: r["n_trips"] for r in PA.operator_trip_totals(spark, str(base)).collect()}
    assert set(est) == set(totals)
    for name, n in totals.items():
        assert n == exact.get(name, 0)
        assert abs(est[name] - n) <= 0.05 * n, (name, est[name], n)


@pytest.mark.parametrize("scale", SCALES)
def test_hourly_quantiles_within_rank_error(spark, data_root, scale):
    base = str(data_root / scale)
    long = PA.arrivals_per_hour(spark, base).toPandas()
    long["caltrans_district"] = long["caltrans_district"].fillna("<null>")
    got = PS.approx_hourly_quantiles(spark, base).toPandas()
    got["caltrans_district"] = got["caltrans_district"].fillna("<null>")
    groups = long.groupby(["caltrans_district", "day_type"]).n_arrivals
    assert len(got) == groups.ngroups
    for _, r in got.iterrows():
        values = np.asarray(groups.get_group((r.caltrans_district, r.day_type)))
        n = len(values)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            assert (values < v).sum() <= (q + 0.01) * n
            assert (values <= v).sum() >= (q - 0.01) * n


def _exact_type_totals(base) -> pd.DataFrame:
    named = _named_stop_times(base)
    named = named[named.arrival_hour.notna()]
    named["day_type"] = np.where(named.service_date.dt.weekday < 5, "weekday", "weekend")
    return (
        named.groupby(["name", "arrival_hour", "day_type"])
        .stop_sequence.count()
        .rename("n")
        .reset_index()
        .astype({"arrival_hour": int})
    )


def test_full_sample_is_exact(spark, data_root):
    base = data_root / "odd"
    exact = _exact_type_totals(base).set_index(["name", "arrival_hour", "day_type"]).n
    got = PS.sampled_arrival_estimate(spark, str(base), fraction=1.0).toPandas()
    got = got.set_index(["name", "arrival_hour", "day_type"])
    assert set(got.index) == set(exact.index)
    assert (got.est_arrivals == exact.reindex(got.index).astype(float)).all()
    assert (got.std_error == 0).all()


def test_sample_total_within_standard_errors(spark, data_root):
    base = data_root / "sf0.01"
    exact_total = _exact_type_totals(base).n.sum()
    got = PS.sampled_arrival_estimate(spark, str(base), fraction=0.1, seed=3).toPandas()
    se_total = math.sqrt((got.std_error**2).sum())
    assert abs(got.est_arrivals.sum() - exact_total) <= 5 * se_total
    assert (got.fraction == 0.1).all()


def test_sample_fraction_must_be_a_probability(spark, data_root):
    with pytest.raises(ValueError):
        PS.sampled_arrival_estimate(spark, str(data_root / "sf0.001"), fraction=0.0)
