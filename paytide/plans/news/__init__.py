"""Fraud news."""
