"""Incremental jobs that update stored tables as new loads arrive."""
