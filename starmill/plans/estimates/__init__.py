"""Approximate aggregations and unbiased samples, for when an exact count isn't worth the shuffle."""
