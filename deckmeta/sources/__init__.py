"""Readers and writers: Parquet tables, JSON files, page caches, quarantines and relational databases."""
