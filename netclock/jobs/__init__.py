"""Batch jobs that write tables: fact table loads and maintenance, and event log maintenance."""
