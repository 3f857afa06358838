"""Data sources and sinks: input tables, topics, persisted tables and shared scratch space."""
