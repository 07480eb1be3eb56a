"""Readers and writers for Parquet tables, CSV files, storage buckets and relational databases."""
