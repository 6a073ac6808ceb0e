"""Data quality checks, quarantine, profiling and reconciliation."""
