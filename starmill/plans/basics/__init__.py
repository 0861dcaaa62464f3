"""Individual pipeline steps exposed as standalone queries.

Use them to inspect or benchmark one step on the real feeds without running the full job.
"""
