"""Monitor the feeds over time and validate them against user-defined rules."""
