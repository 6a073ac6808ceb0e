"""Analyses on top of the warehouse: revenue, retention, payments, trials and product activity."""
