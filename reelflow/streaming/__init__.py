"""Structured Streaming jobs: checkpointed, restartable versions of the layer merges."""
