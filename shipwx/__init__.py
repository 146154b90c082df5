"""shipwx: vessel telemetry and weather analytics on Apache Spark.

Noisy ship position messages (bronze) are parsed into typed positions
(silver), enriched with the nearest-in-time weather observation of their
whole-degree cell (gold), and summarised into fleet, ship, cell and data
quality reports. Every step is a DataFrame-in, DataFrame-out function so
Catalyst can prune, push down and fuse the work.
"""

__version__ = "0.1.0"
