"""Structured Streaming jobs.

The jobs accept arbitrarily late data, and their output is unaffected by batch boundaries or
restarts. State is stored in time-partitioned tables, and each batch reads only the part it needs.
"""
