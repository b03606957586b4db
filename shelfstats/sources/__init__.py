"""Readers: Parquet tables, landed CSV and note files, weekly xlsx workbooks, text."""
