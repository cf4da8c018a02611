"""Incremental jobs on Structured Streaming: upserts and landing with restartable progress."""
