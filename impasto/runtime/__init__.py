"""Cluster runtime utilities used by every job: shared folders, checkpoints and Arrow tasks."""
