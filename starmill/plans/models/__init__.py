"""Models trained on trip data. Trips are aggregated to counts and means before fitting, rather than sampled."""
