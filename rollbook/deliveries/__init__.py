"""Ingestion of CSV exports from branch offices. A corrupt file does not block the others.

The functions take files as ``export_file`` rows, which ``read_incoming_files`` loads from a path.
"""
