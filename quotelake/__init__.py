"""Quotelake: a point-in-time lakehouse for snapshot-style market data, built on PySpark."""

__version__ = "0.1.0"
