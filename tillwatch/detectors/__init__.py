"""Detectors for specific types of fraud and abuse."""
