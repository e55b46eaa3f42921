"""Reports and market analytics built on the data models.

Staged prices have at most one row per symbol and date, so the size of a per-symbol window partition is bounded by the
number of dates, regardless of how often the symbol was pulled.
"""
