"""Operators that prepare text and embeddings for training language models.

The rest of the library does not depend on this package.
"""
