"""Properties over generated inputs: the dense grid keeps totals, has names x hours rows
per day and is idempotent; arrival counts do not depend on row order or partitioning;
every wide list sums to its long rows.

Generated rows are made up; Spark runs each example, so the example counts stay small.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from headway.operators import arrivals as A
from headway.operators.naming import feed_names
from headway.operators.rollups import feed_hour_rollup
from headway.plans import arrivals as PA
from headway.schemas import STOP_TIMES

DAYS = [dt.date(2024, 4, 15), dt.date(2024, 4, 16), dt.date(2024, 4, 20)]
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

count_rows = st.dictionaries(
    keys=st.tuples(st.sampled_from(DAYS), st.sampled_from(["A", "B", "C"]), st.integers(0, 30)),
    values=st.integers(0, 5),
    min_size=1,
    max_size=25,
)


@SETTINGS
@given(rows=count_rows)
def test_dense_grid_keeps_totals_and_shape(spark, rows):
    counts = spark.createDataFrame(
        [(d, n, h, c) for (d, n, h), c in rows.items()],
        "service_date date, name string, arrival_hour int, n_arrivals bigint",
    )
    dense = A.daily_hourly_arrivals(counts).collect()
    assert sum(r.n_arrivals for r in dense) == sum(rows.values())

    names, hours, per_day = defaultdict(set), defaultdict(set), Counter()
    for d, n, h in rows:
        names[d].add(n)
        hours[d].add(h)
    for r in dense:
        per_day[r.service_date] += 1
    assert per_day == {d: len(names[d]) * len(hours[d]) for d in names}

    again = A.daily_hourly_arrivals(
        spark.createDataFrame(
            [(r.service_date, r.name, int(r.arrival_hour), r.n_arrivals) for r in dense],
            "service_date date, name string, arrival_hour int, n_arrivals bigint",
        )
    ).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, dense))


stop_rows = st.lists(
    st.tuples(
        st.sampled_from(DAYS),
        st.sampled_from(["f1", "f2", None]),
        st.sampled_from(["t1", "t2", "t3"]),
        st.one_of(st.none(), st.integers(0, 40)),
        st.one_of(st.none(), st.integers(0, 27)),
    ),
    min_size=1,
    max_size=40,
)


@SETTINGS
@given(rows=stop_rows, parts=st.integers(1, 7), seed=st.integers(0, 1000))
def test_counts_do_not_depend_on_order_or_partitioning(spark, rows, parts, seed):
    full = [(d, f, t, "s", seq, None, None, h, None) for d, f, t, seq, h in rows]
    base = spark.createDataFrame(full, STOP_TIMES)
    shuffled = base.repartition(parts).orderBy(F.rand(seed))
    names = feed_names(
        spark.createDataFrame(
            [(d, f, n) for d in DAYS for f, n in (("f1", "One"), ("f2", "Two"), (None, "Nameless"), ("f2", "Two Too"))],
            "service_date date, feed_key string, name string",
        )
    )

    def counts(df):
        return Counter(map(tuple, A.daily_arrival_counts(feed_hour_rollup(df), names).collect()))

    assert counts(shuffled) == counts(base)


def test_wide_lists_sum_to_long_rows(spark, data_root):
    base = str(data_root / "sf0.01")
    long = PA.arrivals_per_hour(spark, base).where(F.col("caltrans_district").isNotNull())
    sums = {
        (r.source_name, r.caltrans_district, r.day_type): r.s
        for r in long.groupBy("source_name", "caltrans_district", "day_type").agg(F.sum("n_arrivals").alias("s")).collect()
    }
    lengths = Counter((r.source_name, r.caltrans_district, r.day_type) for r in long.collect())
    wide = PA.operator_profiles(spark, base).collect()
    assert len(wide) == len({(s, d) for s, d, _ in sums})
    for r in wide:
        for day_type, lst in (("weekday", r.weekday_arrivals), ("weekend", r.weekend_arrivals)):
            key = (r.source_name, r.caltrans_district, day_type)
            if lst is None:
                assert key not in sums
            else:
                assert sum(lst) == sums[key]
                assert len(lst) == lengths[key]
