"""Batch jobs that take data locations and parameters, compose operators and write the outputs."""
