"""Readers and writers: CSV folders, Parquet tables and relational databases."""
