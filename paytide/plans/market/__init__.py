"""Market share of the payment systems."""
