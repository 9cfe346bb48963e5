"""Incremental table updates from the change feeds, and historical queries."""
