"""Operators that turn a raw corpus into training data for language models.

Nothing else in the library depends on this package. Its operators take their input column names
as arguments, and ignore all other columns unless documented to preserve them.
"""
