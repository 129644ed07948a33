"""Models for running inference on image tiles."""
