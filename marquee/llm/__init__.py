"""Operators that prepare text, page and vector collections for training language models.

Nothing else in the library depends on this package.
"""
