"""scoreledger: train, version, score and audit models over large tables with Spark.

The library is a set of functions from DataFrames to DataFrames, grouped as

* ``sources``    -- reading the ledger tables with their declared schemas, caller queries;
* ``functions``  -- column expressions shared by many operators (name keys, strict JSON, artifacts);
* ``operators``  -- the registry, request log, features, models, metrics, checks and monitoring;
* ``plans``      -- end-to-end jobs (train, publish, score) and ready-made reports over a table folder;
* ``streaming``  -- the same jobs kept current from Structured Streaming sources.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming", "session"]
