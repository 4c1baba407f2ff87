"""Batch jobs that read from and write to a store. Each job is safe to rerun after an interruption."""
