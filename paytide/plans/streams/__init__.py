"""Streaming jobs, replayed over stored feeds."""
