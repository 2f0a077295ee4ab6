"""tallystar: a star-schema warehouse for periodic name-count feeds, built on Spark.

The package lands delivered files (checksums, manifests, archives), stages CSV feeds,
keeps dimensions with lasting surrogate keys, loads facts incrementally, backfills a
detailed feed's gaps from a coarser one, tags dimension members from lookup lists,
profiles and reconciles the feeds, and answers dashboard questions. Every step is a
DataFrame transformation, so Catalyst plans it and Spark runs it across a cluster.

Layout:

- ``sources``: reading the given tables and landed files, staging, exports.
- ``functions``: column expressions shared by the operators.
- ``operators``: DataFrame -> DataFrame building blocks (dimensions, facts,
  profiling, reconciliation, reports, approximations, constraint checks).
- ``plans``: the warehouse store, whole loads, and one job per question.
- ``streaming``: Structured Streaming versions of the loads and totals.
"""

__all__ = ["session"]
