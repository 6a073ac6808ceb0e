"""Warehouse models, each defined as a function that transforms DataFrames into a DataFrame."""
