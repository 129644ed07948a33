"""Readers for input tables and image folders, all with explicit schemas."""
