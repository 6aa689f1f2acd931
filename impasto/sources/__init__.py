"""Readers and writers for image folders, CSV files, tensor tables and training checkpoints."""
