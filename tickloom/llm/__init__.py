"""Operators that turn a raw text corpus into training data for language models.

They take DataFrames with ``doc_id`` and ``text`` columns and ignore all other columns, regardless
of name. Nothing else in the library depends on this package; see its README for an overview.
"""
