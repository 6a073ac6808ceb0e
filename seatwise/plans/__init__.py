"""Model dependencies and the jobs that build and persist the models."""
