"""Operators that turn an ingested corpus into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Every operator processes the full text,
treats null text as empty and ignores extra input columns, so they can't collide with its internal columns.
Nothing else in the library imports this package.
"""
