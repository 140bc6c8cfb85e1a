"""Public budget execution and investment project analytics on Apache Spark."""

__version__ = "0.1.0"
