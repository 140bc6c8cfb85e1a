"""Load plans that compare published sources with the load log to determine what to rebuild."""
