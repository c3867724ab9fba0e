"""Data sources and sinks: input tables, directory trees, stored tables and the catalog."""
