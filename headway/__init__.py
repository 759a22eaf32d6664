"""headway: hourly transit-service analytics on Spark.

From daily GTFS stop-time snapshots the package counts scheduled arrivals per
operator and hour, fills hours without service with zeros, totals them into
weekday and weekend profiles, attaches weekly trip volumes and districts, and
derives report tables, service spans, gaps and pattern labels.

Every operator is a composable ``DataFrame -> DataFrame`` function; dates and
districts are columns, never driver-side loops.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
