"""Spark runtime utilities shared by all jobs: sessions, file system access, table I/O and scratch storage."""
