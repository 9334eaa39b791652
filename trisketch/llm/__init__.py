"""Operators that turn web pages and documents into training data for language models.

Documents are DataFrames with ``doc_id`` (an integer) and ``text`` columns. Unless documented otherwise,
null text is treated as empty, null and duplicate ids pass through unchanged, empty input produces an
empty result, and extra columns are ignored regardless of their names.

The rest of the library does not depend on this package.
"""
