"""Cluster runtime utilities: shared storage, checkpointing and skew-aware joins."""
