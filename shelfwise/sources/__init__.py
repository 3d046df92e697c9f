"""Readers for the raw inputs: extract tables, raw CSV files and landing lines."""
