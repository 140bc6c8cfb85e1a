"""Readers for the input tables and for landed CSV files."""
