"""Readers: parquet tables, text files and directory inventories."""
