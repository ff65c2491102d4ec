"""Readers for topics, archives and metric folders, and parsers that produce typed records."""
