"""Readers and writers for Parquet, CSV, the catalog, JDBC and the shared scratch folder."""
