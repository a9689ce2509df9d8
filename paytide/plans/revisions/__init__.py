"""Revisions to monthly figures."""
