"""Data quality checks, pass/fail verdicts, and the quality gates that act on them."""
