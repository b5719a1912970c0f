"""Readers for source tables (Parquet, CSV, SQL dump, JDBC) and result writers (Parquet, CSV)."""
