"""Readers and writers: raw table scans, CSV and JDBC sources, and the stored tables jobs maintain."""
