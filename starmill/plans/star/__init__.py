"""The star schema (silver) and the reporting tables built from it (gold)."""
