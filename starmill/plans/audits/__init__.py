"""Data quality audits for loaded trips: duplicates, reversals, anomalous amounts and implausible trips."""
