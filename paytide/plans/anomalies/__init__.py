"""Anomaly detection on the monthly series."""
