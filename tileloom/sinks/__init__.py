"""File and table writers that are safe to retry after a failure."""
