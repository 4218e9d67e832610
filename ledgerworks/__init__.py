"""ledgerworks: warehouse-style data operators and pipelines on Spark.

The library is organised by role:

* ``sources``    reading tables, change topics and relational extracts
* ``functions``  column-level helpers (time parsing, calendar parts, sums)
* ``operators``  reusable DataFrame -> DataFrame operators (dedup, upsert,
                 SCD-2, pivots, quality checks, surrogate keys, ...)
* ``plans``      the pipelines users run, built from the operators
* ``streaming``  Structured Streaming jobs over the ledger change topic
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
