"""Utilities for reading, validating and writing tables."""
