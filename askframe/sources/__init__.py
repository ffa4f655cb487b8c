"""Data sources and sinks: directory trees, input tables and versioned tables."""
