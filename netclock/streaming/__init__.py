"""Structured Streaming jobs that update tables incrementally as events arrive.

The jobs do not use watermarks, because events can arrive weeks late and must still be counted. Writes
are keyed by batch ID and idempotent, so a micro-batch replayed after a restart is not applied twice.
"""
