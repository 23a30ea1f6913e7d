"""Keyed event logs and the tables derived from them, on Spark.

- ``logtables.sources``: the log envelope, batch and streaming readers;
- ``logtables.functions``: column functions for keys, text, time and protobuf payloads;
- ``logtables.operators``: changelog tables, point-in-time and snapshot joins, counting,
  sessions, audits and sketches;
- ``logtables.streaming``: streaming aggregates, sinks and the live enrichment;
- ``logtables.plans``: jobs, each a function of ``(spark, folder_of_tables)``.
"""
