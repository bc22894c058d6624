"""Output sinks: object stores for file contents, and atomically published tables for all other results."""
