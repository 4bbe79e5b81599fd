"""Readers and writers for Parquet tables, text files, listings, SequenceFiles and stored tables."""
