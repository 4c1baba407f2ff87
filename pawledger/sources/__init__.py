"""Readers for Parquet tables, saved JSON pages, CSV files and live portals."""
