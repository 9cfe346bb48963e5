"""Readers and writers for input tables, CSV, JSON, storage layers and intermediate results."""
