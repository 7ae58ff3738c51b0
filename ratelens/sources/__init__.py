"""Readers and writers: Parquet tables, raw text lines, CSV exports, snapshot tables."""
