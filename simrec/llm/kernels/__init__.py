"""Numerical kernels that operate on bounded data: a single batch, shard or summary."""
