"""Structured Streaming jobs. Every job resumes from its checkpoint in the lake."""
