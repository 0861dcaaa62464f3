"""Structured Streaming jobs for the taxi data.

Trips can arrive weeks late, and faulty clocks date some years in the future, so any watermark would drop valid rows.
No job uses one, and results are independent of micro-batch boundaries, batch order and restarts.
"""
