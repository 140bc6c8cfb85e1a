"""Data quality checks that explain missing or split report rows and unreconciled totals."""
