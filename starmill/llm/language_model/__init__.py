"""Perplexity scoring with an interpolated modified Kneser-Ney n-gram model, trained in Spark and memory-mapped."""
