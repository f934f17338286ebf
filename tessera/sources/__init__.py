"""Readers and writers for the raw input formats."""
