"""pulse: Spark-native analytics for social posts, federated post streams, text corpora,
aircraft position feeds and a hotel-reservation warehouse.

Every transformation is a plain function from DataFrames to a DataFrame (or a Column
expression), so the same code serves batch and Structured Streaming wherever Spark allows.
Jobs that read inputs and write outputs live in :mod:`pulse.plans`.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
