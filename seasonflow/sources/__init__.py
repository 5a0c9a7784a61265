"""Readers and writers: project tables, delimited text, legacy exports, JDBC."""
