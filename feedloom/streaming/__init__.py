"""Structured Streaming jobs over pushed messages and polled documents.

Every job writes through a checkpointed sink: a file sink (exactly-once through
its commit log) for append outputs, or a versioned upsert table for updated
aggregates. A restarted query resumes from its checkpoint without losing or
repeating rows.
"""
