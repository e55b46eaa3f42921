"""Ingestion of vendor responses through raw files into bronze, and bronze table maintenance."""
