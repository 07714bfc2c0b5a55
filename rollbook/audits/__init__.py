"""Audits of the source and downstream table for missing, duplicate, truncated or anomalous data."""
