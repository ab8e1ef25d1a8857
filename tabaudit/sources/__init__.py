"""Readers for tables, workbooks and delimited files, and writers for tables, deliveries and reports."""
