"""Readers and writers for delivery files, Parquet, CSV and versioned tables."""
