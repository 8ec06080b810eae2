"""Data sources and sinks: files, topics, serving tables and scratch space."""
