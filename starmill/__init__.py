"""Quality-gated star schemas for taxi trips, on PySpark."""

__version__ = "0.1.0"
