"""Batch jobs that write a dataset: loading pages, merging feeds and maintaining derived tables."""
