"""Batch jobs. Each ends in a single commit and is safe to rerun after failure or success."""
