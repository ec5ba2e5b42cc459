"""Structured Streaming forms of the loads: micro-batches over landed files, checkpointed."""
