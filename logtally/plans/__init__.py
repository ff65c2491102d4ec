"""Batch reports as DataFrame transformations. Callers are responsible for writing the output."""
