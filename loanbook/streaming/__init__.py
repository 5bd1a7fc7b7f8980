"""Structured Streaming over the loan, request and mail feeds. Entry points are in ``jobs``.

Events can arrive over a year late and the ledger must not drop them, so no stream uses an
event-time watermark. State is stored on disk, in RocksDB or in tables, and each micro-batch writes
only new or changed rows.
"""
