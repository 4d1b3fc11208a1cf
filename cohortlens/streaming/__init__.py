"""Incremental jobs: Structured Streaming over arriving files, with checkpoints."""
