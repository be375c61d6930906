"""Scans and sinks: delimited text, Parquet tables, row ranges, stored graphs."""
