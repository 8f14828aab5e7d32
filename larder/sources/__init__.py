"""Data sources and sinks: input tables, the CSV landing folder and the warehouse."""
