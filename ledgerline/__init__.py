"""Spark-native ingestion and checking of financial-filing data.

The package unpacks tab-separated tables shipped inside JSON envelope files,
types and profiles them, publishes them as keyed JSON messages, loads those
messages into normalised collections with lineage, first-wins submissions and
dead letters, and runs freshness and contract checks on an access-log
collection.  Every operator is a DataFrame -> DataFrame function built from
Spark's own expressions, so the same code runs on a laptop and on a cluster.
"""

__all__ = ["specs"]
