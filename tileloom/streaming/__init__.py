"""Streaming services, each with a job that replays stored tables through it."""
