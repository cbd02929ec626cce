"""Structured Streaming jobs that keep alert and decision tables current."""
