"""Readers and writers for Parquet tables, CSV exports, prediction files and fitted artifacts."""
