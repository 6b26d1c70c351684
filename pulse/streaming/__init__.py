"""Structured Streaming: topic sources, stream aggregations, ranking per micro-batch,
exactly-once sinks and per-feed state. Stateless record operators are shared with batch
jobs (see :mod:`pulse.operators.toots`)."""
