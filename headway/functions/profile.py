"""Expressions over a 24-entry hour profile (``array<bigint>``, index = hour 0-23).

They run inside whole-stage code generation as higher-order array functions, so the
measures of an operator's day need no extra shuffle, explode or window.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOURS = 24


def hours_range() -> Column:
    return F.sequence(F.lit(0), F.lit(HOURS - 1))


def band_sum(profile: Column, first: int, last: int) -> Column:
    """Sum of hours ``first``..``last`` inclusive."""
    return F.aggregate(F.slice(profile, first + 1, last - first + 1), F.lit(0).cast("bigint"), lambda a, x: a + x)


def band_max(profile: Column, first: int, last: int) -> Column:
    return F.array_max(F.slice(profile, first + 1, last - first + 1))


def total(profile: Column) -> Column:
    return band_sum(profile, 0, HOURS - 1)


def first_hour_where(profile: Column, pred) -> Column:
    """Lowest hour whose count satisfies ``pred``; NULL when none does."""
    pos = F.array_position(F.transform(profile, pred), True)
    return F.when(pos > 0, (pos - 1).cast("int"))


def last_hour_where(profile: Column, pred) -> Column:
    pos = F.array_position(F.reverse(F.transform(profile, pred)), True)
    return F.when(pos > 0, (F.lit(HOURS) - pos).cast("int"))


def count_where(profile: Column, pred) -> Column:
    return F.size(F.filter(profile, pred)).cast("int")


def peak_hour(profile: Column) -> Column:
    """Busiest hour; the earliest wins ties."""
    return (F.array_position(profile, F.array_max(profile)) - 1).cast("int")


def trough_hour(profile: Column) -> Column:
    """Quietest hour; the earliest wins ties."""
    return (F.array_position(profile, F.array_min(profile)) - 1).cast("int")


def zero_runs(profile: Column) -> Column:
    """Maximal runs of hours with 0 arrivals, as ``array<struct<gap_start, gap_end>>``.

    Half-open: ``gap_end`` is the hour after the run, 24 when it reaches 23. Runs do
    not wrap past midnight.
    """
    starts = F.filter(
        hours_range(),
        lambda h: (F.element_at(profile, h + 1) == 0)
        & ((h == 0) | (F.element_at(profile, F.greatest(h, F.lit(1))) > 0)),
    )

    def run_end(s: Column) -> Column:
        served_after = F.filter(hours_range(), lambda h: (h > s) & (F.element_at(profile, h + 1) > 0))
        return F.coalesce(F.array_min(served_after), F.lit(HOURS))

    return F.transform(starts, lambda s: F.struct(s.alias("gap_start"), run_end(s).alias("gap_end")))
