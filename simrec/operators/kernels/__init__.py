"""Matrix kernels that run within a single task on bounded batches supplied by the operators."""
