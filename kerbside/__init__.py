"""Kerbside: enrich electric-vehicle charging sites with nearby points of interest using Spark."""

__version__ = "0.1.0"
