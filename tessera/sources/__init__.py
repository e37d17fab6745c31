"""Readers and writers: Parquet tables, text files, CSV lines and labelled corpora."""
