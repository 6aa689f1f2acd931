"""NumPy kernels that Spark tasks apply to one size-limited batch of rows at a time."""
