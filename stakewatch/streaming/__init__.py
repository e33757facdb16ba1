"""Streaming detectors and aggregations for the transaction feed.

Duplicates can arrive after any delay, some rows arrive weeks late, and no row may be dropped, so
no stream uses a watermark. Running totals keep their state in RocksDB. The other streams already
persist rows to a table, and deduplicate against the matching id range of that table.
In both cases memory use is bounded, and a restart resumes without losing or duplicating rows.
"""
