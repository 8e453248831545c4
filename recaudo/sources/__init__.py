"""Readers and writers: Parquet project tables, delimited extracts and
exports, and delivered text files held as a table of lines."""
