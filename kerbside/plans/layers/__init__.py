"""The main ETL pipeline: from the site register through bronze and silver to the gold mart."""
