"""Incremental loads built on Structured Streaming with ``foreachBatch``."""
