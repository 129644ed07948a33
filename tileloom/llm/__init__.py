"""Prepare text corpora for language-model training: filter, deduplicate, decontaminate, mix, encode, archive.

The operators take and return DataFrames; `queries` applies each to its input table. Nothing else in the library
depends on this package.
"""
