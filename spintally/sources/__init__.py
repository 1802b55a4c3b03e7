"""Readers for Parquet tables, CSV folders and landing folders."""
