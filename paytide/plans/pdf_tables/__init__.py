"""Tables extracted from PDF reports."""
