"""Structured Streaming forms of the one-pass jobs, run to completion into exactly-once logs."""
