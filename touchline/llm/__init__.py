"""Operators that turn a raw corpus into training data for language models.

Documents are DataFrames with ``doc_id`` and ``text``. Operators select only the columns they need,
so extra columns never cause name collisions. Words are delimited by ASCII whitespace.
Token IDs are stored in binary columns as little-endian unsigned 32-bit integers.
Nothing else in the library depends on this package.
"""
