"""DataFrame-to-DataFrame operators. None of them reads, writes, collects or caches, so
each composes into larger plans and, where Spark allows, runs on streams unchanged."""
