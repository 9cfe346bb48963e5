"""POI acquisition jobs: plan search areas, query them and ingest raw responses."""
