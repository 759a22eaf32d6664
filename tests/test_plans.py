"""Physical plans: filters and column selections reach the Parquet scan, no Python UDF
runs, and every window is partitioned (none gathers a whole table into one task).
"""

from __future__ import annotations

import re

import pytest

from headway.plans import arrivals as PA
from headway.plans import report as PR
from headway.plans import snapshots as PS
from headway.sources.tables import as_period


def long_result(spark, base):
    return PA.ArrivalPlan(spark, base, as_period(None)).long()


def wide_result(spark, base):
    return PA.ArrivalPlan(spark, base, as_period(None)).wide()


JOBS = {
    "wide_result": wide_result,
    "long_result": long_result,
    "district_report": PR.district_report,
    "trip_volume_scale": PR.trip_volume_scale,
    "service_gaps": PR.service_gaps,
    "top_operators_per_district": PR.top_operators_per_district,
    "week_over_week_change": PR.week_over_week_change,
    "stop_times_quality": PS.stop_times_quality,
    "latest_call_per_stop": PS.latest_call_per_stop,
    "busiest_stops": PS.busiest_stops,
}


def executed_plan(df) -> str:
    """The executed (final adaptive) plan, with scan metadata printed in full."""
    conf = df.sparkSession.conf
    before = conf.get("spark.sql.maxMetadataStringLength")
    conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        df.collect()
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        conf.set("spark.sql.maxMetadataStringLength", before)


def _scans(plan: str, table: str) -> list[str]:
    return [line for line in plan.splitlines() if "FileScan parquet" in line and f"/{table}.parquet" in line]


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_udf_and_partitioned_windows(spark, data_root, name):
    plan = executed_plan(JOBS[name](spark, str(data_root / "sf0.001")))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|PythonUDF|FlatMapGroupsInPandas|MapInPandas", plan)
    for line in plan.splitlines():
        if re.search(r"\bWindow \[", line):
            partition_spec = line.rstrip().split("], [")[-2]
            assert partition_spec.strip(), line


def test_core_scans_push_the_period_and_prune_columns(spark, data_root):
    plan = executed_plan(wide_result(spark, str(data_root / "sf0.001")))
    scans = _scans(plan, "stop_times")
    assert scans
    for scan in scans:
        assert "GreaterThanOrEqual(service_date,2024-04-15)" in scan
        assert "LessThanOrEqual(service_date,2024-04-21)" in scan
        schema = re.search(r"ReadSchema: struct<([^>]*)>", scan).group(1)
        for unused in ("stop_id", "arrival_time", "departure_time", "extracted_at"):
            assert unused not in schema, scan
    for scan in _scans(plan, "trips"):
        assert "route_id" not in re.search(r"ReadSchema: struct<([^>]*)>", scan).group(1)


def test_district_read_pushes_its_filter(spark, data_root, tmp_path):
    base = str(data_root / "sf0.001")
    out = str(tmp_path / "long")
    district = PA.arrivals_per_hour(spark, base, out=out).where("caltrans_district is not null").first().caltrans_district
    plan = executed_plan(PR.read_long_result(spark, out, district))
    assert any("PushedFilters: [IsNotNull(caltrans_district), EqualTo(caltrans_district" in line for line in plan.splitlines())
