"""Fraud analytics for payment data on Apache Spark."""

__version__ = "0.1.0"
