"""Operators that turn raw text into training data for language models.

The rest of the library does not depend on this package. See `README.md` in this directory for each
operator's algorithm and how it scales.
"""
