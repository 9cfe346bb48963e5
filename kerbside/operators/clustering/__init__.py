"""Density-based clustering of sites."""
