"""Shared utilities for the corpus operators: batching, word splitting, tokenization, file I/O and document keys."""
