"""Data sources and sinks: captures, the topic and the stored tables."""
