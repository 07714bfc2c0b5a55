"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Every job reads tables from a ``folder`` as streams, keeps its checkpoint and tables under
``store``, and returns the result once all available input is processed. Rerun it with the same
``store`` to resume; without one it uses scratch space.

Records can be backdated by months and changes can arrive days late. None may be dropped, so no job
sets a watermark. Aggregation state is kept in RocksDB, and rows that must be retained indefinitely
are kept in stored tables, so neither has to fit in executor memory.
"""
