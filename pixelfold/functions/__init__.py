"""Column expressions and NumPy helpers that operate on Arrow batches."""
