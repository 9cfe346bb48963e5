"""DataFrame-to-DataFrame operators, independent of storage paths and table names."""
