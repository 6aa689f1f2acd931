"""Impasto: image dataset processing and denoising diffusion models on Spark."""

__version__ = "0.1.0"
