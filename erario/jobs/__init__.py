"""Restartable batch jobs that plan, build, store and log the reporting tables."""
