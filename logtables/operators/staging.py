"""Re-keying records and staging a log by key.

A re-key gives each record a new key (and optionally a new value) and keeps the rest of the
envelope. Staging writes a log so that all records of a key share one partition, the layout a
keyed consumer expects; joins and aggregates in Spark shuffle by themselves, so staging is
only for users who want the staged log itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from logtables.sources.envelope import ENVELOPE, distinct_records

def rekey(df: DataFrame, key: Column, value: Column | None = None) -> DataFrame:
    """Records with ``key`` as their new key (and ``value`` as their new value, if given)."""
    columns = {"key": key}
    if value is not None:
        columns["value"] = value
    return df.withColumns(columns)


def as_log(records: DataFrame, topic: str, partitions: int, first_offset: Column | None = None) -> DataFrame:
    """Records with ``key`` and ``value`` as a new log in the envelope schema.

    A key's hash picks its partition. Offsets are unique and have gaps, and a key's records have
    no set order, so each key should occur once or with equal values. Nothing is sorted or shuffled.
    ``first_offset`` puts the records behind those of an existing log.
    """
    number = F.monotonically_increasing_id()
    return records.select(
        "key",
        "value",
        F.lit(topic).alias("topic"),
        F.pmod(F.xxhash64("key"), F.lit(partitions)).cast("int").alias("partition"),
        (number if first_offset is None else first_offset + number).alias("offset"),
        F.current_timestamp().alias("timestamp"),
    )


def stage_by_key(spark: SparkSession, records: DataFrame, path: str, partitions: int) -> DataFrame:
    """Write envelope records to ``path`` partitioned by key hash; read them back as a log.

    Each non-null key goes to partition ``hash(key) mod partitions``, replayed copies once. The
    staged offset numbers source positions: it rises with (source partition, source offset) and is
    unique, so no sort is needed. Before the write, Spark evens out the tasks per partition, which
    bounds the number of files. The result has the envelope columns plus ``source_partition`` and
    ``source_offset``.
    """
    span = records.agg(F.max("offset") + 1).scalar()
    staged = distinct_records(records.where(F.col("key").isNotNull())).select(
        "key",
        "value",
        "topic",
        F.pmod(F.xxhash64("key"), F.lit(partitions)).cast("int").alias("partition"),
        (F.col("partition") * span + F.col("offset")).alias("offset"),
        "timestamp",
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
    )
    staged.hint("rebalance", "partition").write.partitionBy("partition").parquet(path)
    schema = StructType(
        [*ENVELOPE.fields, StructField("source_partition", IntegerType()), StructField("source_offset", LongType())]
    )
    return spark.read.schema(schema).parquet(path)
