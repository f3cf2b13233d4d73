"""Operators that turn web pages, documents and chat logs into training data for language models.

The rest of the library does not depend on this package.
"""
