"""Validate, age, route and deliver JSON person messages with Spark.

The same DataFrame transforms serve the batch reports in ``plans`` and the
Structured Streaming jobs in ``streaming``.
"""

__version__ = "0.1.0"
