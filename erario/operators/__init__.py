"""Generic DataFrame operators with no budget-specific logic."""
