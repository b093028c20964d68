"""Readers and writers: raw Parquet tables, CSV folders, LIBSVM lines, saved models."""
