"""A star-schema warehouse for order-management data, built and queried with PySpark."""

__version__ = "0.1.0"
