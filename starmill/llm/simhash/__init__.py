"""Near-duplicate detection: compute SimHash fingerprints, match them by Golay-code fuzzy hashing, and group them."""
