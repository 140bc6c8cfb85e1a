"""Transformations that build the reporting tables from ledger rows."""
