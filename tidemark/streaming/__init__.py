"""Structured Streaming forms of the jobs: micro-batches, checkpointed progress and state."""
