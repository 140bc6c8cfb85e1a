"""Sinks with idempotent writes that are safe to retry after an interruption."""
