"""DataFrame-to-DataFrame operators: ingest shaping, version choice, rollups, reports, checks."""
