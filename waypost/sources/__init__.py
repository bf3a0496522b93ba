"""Readers, writers and persisted tables. Paths may be on any file system that Spark supports."""
