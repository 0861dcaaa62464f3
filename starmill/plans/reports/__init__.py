"""Dashboard metrics. Each report takes complete trips, as defined in ``plans.trips``."""
