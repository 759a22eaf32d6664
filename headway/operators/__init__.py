"""DataFrame operators: naming joins, rollups, reshaping, arrivals, reports, patterns,
quality checks, revisions, estimates and learned models."""
