"""Readers and writers for Parquet, CSV and JSON files, HTTP feeds and relational databases."""
