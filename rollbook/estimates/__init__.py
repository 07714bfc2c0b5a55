"""Approximate queries that use sketches and samples to avoid the large shuffles of exact ones."""
