"""Operators that prepare text corpora for training language models.

This package is optional: the rest of the library never imports it.
Operators select only their documented columns and ignore all others, regardless of name.
"""
