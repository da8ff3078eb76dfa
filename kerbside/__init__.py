"""Spark-native analytics for city sensor feeds: bins, weather stations, pedestrian counters.

Subpackages: ``functions`` (column expressions for parsing), ``sources``
(tables, stores, connectors), ``operators`` (DataFrame transformations),
``streaming`` (Structured Streaming ingest and live tables) and ``plans``
(named queries and durable jobs).
"""
