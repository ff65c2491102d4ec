"""Operators that turn a text corpus into training data for language models.

See README.md in this directory for details. Nothing else in the library imports this package.
"""
