"""Stored tables maintained by idempotent incremental loads."""
