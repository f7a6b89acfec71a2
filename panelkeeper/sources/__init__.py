"""Data sources and sinks: vendor feeds, the warehouse, snapshots and external files."""
