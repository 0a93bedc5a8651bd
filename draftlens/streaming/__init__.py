"""Structured Streaming jobs: the batch jobs' results, kept current as rows arrive."""
