"""Table schemas: the Spark schema of every input table and of the results.

Inputs are checked on entry for their required columns and types; extra columns
pass through untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

STOP_TIME_COLUMNS = [
    "service_date",
    "feed_key",
    "trip_id",
    "stop_id",
    "stop_sequence",
    "arrival_time",
    "departure_time",
    "arrival_hour",
    "extracted_at",
]

STOP_TIMES = T.StructType(
    [
        T.StructField("service_date", T.DateType()),
        T.StructField("feed_key", T.StringType()),
        T.StructField("trip_id", T.StringType()),
        T.StructField("stop_id", T.StringType()),
        T.StructField("stop_sequence", T.LongType()),
        T.StructField("arrival_time", T.StringType()),
        T.StructField("departure_time", T.StringType()),
        T.StructField("arrival_hour", T.IntegerType()),
        T.StructField("extracted_at", T.TimestampType()),
    ]
)

TRIPS = T.StructType(
    [
        T.StructField("service_date", T.DateType()),
        T.StructField("feed_key", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("trip_id", T.StringType()),
        T.StructField("route_id", T.StringType()),
        T.StructField("route_short_name", T.StringType()),
        T.StructField("direction_id", T.IntegerType()),
        T.StructField("shape_id", T.StringType()),
        T.StructField("trip_instance_key", T.StringType()),
    ]
)

ORGANIZATIONS = T.StructType(
    [
        T.StructField("service_date", T.DateType()),
        T.StructField("feed_key", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("organization_name", T.StringType()),
        T.StructField("organization_id", T.StringType()),
        T.StructField("caltrans_district", T.StringType()),
    ]
)

DISTRICTS = T.StructType(
    [
        T.StructField("caltrans_district", T.StringType()),
        T.StructField("district_number", T.IntegerType()),
        T.StructField("district_name", T.StringType()),
    ]
)

PATTERN_LABELS = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("pattern", T.StringType()),
        T.StructField("labelled_on", T.DateType()),
    ]
)

STOPS = T.StructType(
    [
        T.StructField("service_date", T.DateType()),
        T.StructField("feed_key", T.StringType()),
        T.StructField("stop_id", T.StringType()),
        T.StructField("stop_name", T.StringType()),
        T.StructField("stop_lat", T.DoubleType()),
        T.StructField("stop_lon", T.DoubleType()),
    ]
)

CALENDAR_EXCEPTIONS = T.StructType(
    [
        T.StructField("service_date", T.DateType()),
        T.StructField("feed_key", T.StringType()),
        T.StructField("exception_type", T.StringType()),
        T.StructField("description", T.StringType()),
    ]
)

TABLES: dict[str, T.StructType] = {
    "stop_times": STOP_TIMES,
    "stop_time_revisions": STOP_TIMES,
    "trips": TRIPS,
    "organizations": ORGANIZATIONS,
    "districts": DISTRICTS,
    "pattern_labels": PATTERN_LABELS,
    "stops": STOPS,
    "calendar_exceptions": CALENDAR_EXCEPTIONS,
}

# Columns each table must carry for the pipeline to run at all.
REQUIRED: dict[str, list[str]] = {
    "stop_times": STOP_TIME_COLUMNS,
    "stop_time_revisions": STOP_TIME_COLUMNS,
    "trips": ["service_date", "feed_key", "name", "trip_id"],
    "organizations": ["service_date", "name", "caltrans_district"],
    "districts": ["caltrans_district"],
    "pattern_labels": ["name", "pattern", "labelled_on"],
    "stops": STOPS.names,
    "calendar_exceptions": ["service_date", "feed_key", "exception_type"],
}

LONG_RESULT = T.StructType(
    [
        T.StructField("source_name", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("arrival_hour", T.ByteType()),
        T.StructField("day_type", T.StringType()),
        T.StructField("n_arrivals", T.LongType()),
        T.StructField("n_trips", T.LongType()),
        T.StructField("caltrans_district", T.StringType()),
    ]
)


class SchemaError(ValueError):
    """An input table lacks a required column or carries it with the wrong type."""


def check_columns(df: DataFrame, table: str) -> DataFrame:
    """Fail early when ``df`` lacks a required column of ``table`` or has it mistyped.

    Types are compared loosely for integers (any integral type is accepted where an
    integer is declared) because Parquet writers differ in the widths they pick.
    """
    declared = {f.name: f.dataType for f in TABLES[table].fields}
    actual = {f.name: f.dataType for f in df.schema.fields}
    missing = [c for c in REQUIRED[table] if c not in actual]
    if missing:
        raise SchemaError(f"{table} lacks required columns {missing}")
    for col in REQUIRED[table]:
        want, got = declared[col], actual[col]
        if want == got:
            continue
        if isinstance(want, T.IntegralType) and isinstance(got, T.IntegralType):
            continue
        if isinstance(want, T.TimestampType) and isinstance(got, T.TimestampNTZType):
            continue
        raise SchemaError(f"{table}.{col} is {got.simpleString()}, expected {want.simpleString()}")
    return df
