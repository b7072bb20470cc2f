"""Operators that turn a table of raw documents into training data for language models.

Each document is a row with an integer ``doc_id`` and a ``text`` column. The rest of the library does not depend on
this package.
"""
