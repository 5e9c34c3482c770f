"""Readers and writers: Parquet tables, JSON Lines exports, named views and stored catalogs."""
