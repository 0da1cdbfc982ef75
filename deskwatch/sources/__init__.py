"""Data sources and sinks: topics, history files and stored tables."""
