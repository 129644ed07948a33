"""Numpy helpers that tasks call on one tile, block or file at a time."""
