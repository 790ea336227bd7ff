"""Hourly electricity metering and time-of-use billing on Spark.

``functions`` provides column expressions, ``operators`` and ``models`` provide DataFrame transformations,
``sources`` reads and writes tables, and ``plans`` and ``streaming`` compose these into runnable jobs.
"""

__version__ = "0.1.0"
