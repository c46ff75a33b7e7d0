"""Readers and writers for CSV dialects, file deliveries, Parquet inputs and updatable tables."""
