"""Data sources and sinks: input tables, the raw folder, databases and scratch space."""
