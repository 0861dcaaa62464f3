"""PII detection in text using validated pattern matching, extended with a skip-chain conditional random field."""
