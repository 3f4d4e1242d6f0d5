"""Jobs: ingest, refresh and publish plans built from the operators."""
