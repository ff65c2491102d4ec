"""Streaming and batch metrics over web connection logs, on PySpark."""
