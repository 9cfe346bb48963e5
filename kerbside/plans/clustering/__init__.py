"""Jobs that cluster sites so they can share a search, and tune the clustering parameters."""
