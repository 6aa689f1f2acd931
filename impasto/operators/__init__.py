"""DataFrame operators used to build the jobs in `impasto.plans` and `impasto.streaming`."""
