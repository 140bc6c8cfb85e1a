"""Budget execution and investment project analytics."""
