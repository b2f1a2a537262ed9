"""Structured Streaming jobs that incrementally update staged tables.

Each job returns a stream writer with its checkpoint location set, which can be started with any trigger.
No job uses a watermark, because late census data must never be dropped. Micro-batches are idempotent,
so they are safe to replay after a restart.
"""
