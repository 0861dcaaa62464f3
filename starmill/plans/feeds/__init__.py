"""Ingest raw meter files and spreadsheet exports into the bronze tables."""
