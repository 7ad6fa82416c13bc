"""Readers of the raw extracts and of hand-kept files."""
