"""Consolidate, audit and reconcile messy spreadsheet exports with Spark."""

__version__ = "0.1.0"
