"""Keyed logs stored in the columns of a message-broker source.

Every log has the columns of Spark's Kafka source, so a file-backed log and a broker topic
are interchangeable behind these readers:

    key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP

``(topic, partition, offset)`` names a record. A replayed delivery can store the same record
twice as an exact copy; :func:`distinct_records` keeps each record once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from logtables.sources.folders import is_file

ENVELOPE = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
    ]
)
ENVELOPE_COLUMNS = [f.name for f in ENVELOPE.fields]
RECORD_ID = ["topic", "partition", "offset"]

#: Stored bytes of a log that one task takes when records are compared.
BYTES_A_TASK = 4 << 20
#: Beyond so many tasks their number costs more than their size, and Spark spills what does not fit.
MOST_TASKS = 10_000
#: Spark gives a size above this where it knows nothing.
LARGEST_SIZE = 1 << 60


def table_path(base_dir: str, name: str) -> str:
    """Path of a table stored as ``<base_dir>/<name>.parquet``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a Parquet table by name from a folder of tables."""
    return spark.read.parquet(table_path(base_dir, name))


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a whole log from its earliest record, with the envelope schema (no inference)."""
    return spark.read.schema(ENVELOPE).parquet(path)


def stream_path(spark: SparkSession, path: str) -> str:
    """The path under which the file stream source takes a table.

    The source lists a folder or a pattern. A single file becomes a pattern that fits only itself, so a
    stored table can also be replayed as a stream.
    """
    return f"{path[:-1]}[{path[-1]}]" if is_file(spark, path) else path


def read_log_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read a log as a stream from its earliest record, with the envelope schema.

    ``max_files_per_trigger`` bounds each micro-batch, which bounds the state work per batch.
    """
    reader = spark.readStream.schema(ENVELOPE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(spark, path))


def read_kafka_stream(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """Read a broker topic from its earliest offset; the columns are the envelope's.

    Needs Spark's Kafka connector on the classpath.
    """
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .load()
        .select(*ENVELOPE_COLUMNS)
    )


def distinct_records(df: DataFrame) -> DataFrame:
    """Keep each record once.

    Replayed copies are exact, so a full-row ``distinct`` over the projected columns equals
    deduplication by ``(topic, partition, offset)`` as long as those columns are kept.
    """
    return copies_together(df).distinct()


def copies_together(df: DataFrame) -> DataFrame:
    """The same rows, with all copies of a record in one task.

    The record id is near unique, so the shuffle has no hot key, and nothing is gained by looking
    for copies before it. A larger log is dealt to more tasks, not to larger ones.
    """
    record_id = [c for c in RECORD_ID if c in df.columns]
    tasks = tasks_for(df)
    return df.repartition(tasks, *record_id) if tasks and record_id else df


def tasks_for(df: DataFrame) -> int | None:
    """How many tasks hold ``df`` in parts of :data:`BYTES_A_TASK`, and at least one for each core.

    None where Spark does not know the size, as for rows that come from Python.
    """
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    if size > LARGEST_SIZE:
        return None
    return min(max(df.sparkSession.sparkContext.defaultParallelism, -(-size // BYTES_A_TASK)), MOST_TASKS)


def more_tasks_for(df: DataFrame) -> int | None:
    """:func:`tasks_for`, where that is more than Spark's own number of shuffle partitions; else None.

    Spark joins small partitions of its own number, but does not cut large ones before a window.
    """
    tasks = tasks_for(df)
    return tasks if tasks and tasks > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) else None


def to_envelope(df: DataFrame, topic: str | None = None) -> DataFrame:
    """Project a DataFrame with at least key and value into the envelope columns."""
    cols = []
    for field in ENVELOPE.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType))
        elif field.name == "topic" and topic is not None:
            cols.append(F.lit(topic).alias("topic"))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)
