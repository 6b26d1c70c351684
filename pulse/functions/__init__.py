"""Column expressions: every function here takes and returns a ``Column`` and runs inside
Spark's generated code, never as a per-row Python UDF."""
