"""Readers for the shop's source data and writers for job outputs."""
