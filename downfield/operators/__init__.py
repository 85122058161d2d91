"""DataFrame operators: cleaning and tagging plays, the rollup, reports, quality, ingest, estimates."""
