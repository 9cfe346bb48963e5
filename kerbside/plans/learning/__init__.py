"""Models for segmenting sites and imputing missing map data."""
