"""Batch jobs that chain operators, run validation checks and publish their results to a store."""
