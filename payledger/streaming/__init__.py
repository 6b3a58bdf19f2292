"""Structured Streaming jobs that update store tables with exactly-once semantics across restarts.

Rows can arrive days late or be redelivered at any time, and must not be lost or double-counted.
The jobs therefore use no event-time watermark and keep state on disk, in RocksDB or in the store.
"""
