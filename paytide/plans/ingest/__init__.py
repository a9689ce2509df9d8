"""Ingestion of raw workbooks and CSV exports."""
