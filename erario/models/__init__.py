"""Forecasting, risk scoring and clustering models trained on the ledger and the registry."""
