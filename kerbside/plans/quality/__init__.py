"""Data quality checks for the site register, the bronze layer and the map data."""
