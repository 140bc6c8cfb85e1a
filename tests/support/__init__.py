"""Test data builders, reference implementations of the readers, and comparison helpers."""
