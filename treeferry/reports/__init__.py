"""Read-only operational reports for syncs: capacity planning, validation and log analysis."""
