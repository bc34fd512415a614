"""Structured Streaming versions of the batch analyses, checkpointed so they can safely stop and resume."""
