"""Prepare a text corpus for training language models: filter, deduplicate, redact, score, tokenize and pack it.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Nothing else in the library
depends on this package.
"""
