"""Batch jobs that maintain the lake's tables. Every job is safe to rerun."""
