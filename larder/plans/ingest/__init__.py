"""Ingestion of CSV exports into the bronze layer, with optional sampling."""
