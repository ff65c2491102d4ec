"""Sinks that publish results without exposing partial output after a retry or crash."""
