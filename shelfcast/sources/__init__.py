"""Utilities for reading, writing and staging tables."""
