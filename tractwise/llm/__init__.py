"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library depends on this package. Unless documented otherwise, an operator
returns its input with columns added. Input columns with the same names (case-insensitive) are
replaced; all others pass through unchanged, regardless of their names.
"""
