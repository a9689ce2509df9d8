"""Batch entry points. Each takes its inputs and an output folder, and publishes atomically."""
