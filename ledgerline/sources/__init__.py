"""Readers for the order-line tables, CSV extracts and spreadsheet workbooks."""
