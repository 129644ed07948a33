"""Synthetic test data, single-machine reference implementations of the jobs, and comparison helpers."""
