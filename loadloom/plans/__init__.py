"""Batch jobs that read from input paths, apply the operators and write the results."""
