"""Structured Streaming versions of the batch jobs.

Each function returns a configured ``DataStreamWriter``, to be run with ``start`` or
``run_available_now`` from :mod:`pixelfold.streaming.sinks`. A stream restarted from the same
checkpoint directory keeps exactly-once semantics.
"""
