"""Incremental jobs on Structured Streaming (``availableNow`` triggers, checkpointed)."""
