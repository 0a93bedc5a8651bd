"""Readers and writers for the service's inputs and stored tables."""
