"""Readers and writers: Parquet tables, delimited text, partitioned tables, tag stores."""
