"""Reporting tables for analysts, operations and leadership, derived from scored orders."""
