"""Column expressions and executor-side helpers for processing Arrow batches."""
