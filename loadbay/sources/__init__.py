"""Readers and writers for Parquet tables, delimited exports, the warehouse and scratch space."""
