"""Data sources and sinks: folders, topics and database tables."""
