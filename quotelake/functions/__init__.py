"""Scalar functions for vendor payloads: JSON access, strict casts and ingestion timestamps.

Each takes a column name or SQL expression string and returns a ``Column`` composed of built-in
expressions. None depends on the session's time zone or ANSI mode, and none raises on invalid data.
"""
