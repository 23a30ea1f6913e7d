"""Portions of logs that reach a running stream one after another.

The records wait in a folder that no stream sees, cut by their ``slice``. A portion is let in by
renaming its folder, so a stream reads all of its records, of every log in it, in the same
micro-batch. The store must rename a folder in one step, as HDFS and local file systems do.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from logtables.functions.time import utc_date
from logtables.operators.changelog import OFFSET_BLOCK
from logtables.sources.envelope import ENVELOPE, ENVELOPE_COLUMNS
from logtables.sources.folders import make_folder, names_in, rename

_WAITING = "_waiting"
_SCHEMA = StructType([*ENVELOPE.fields, StructField("log", StringType())])


def by_arrival_day(log: DataFrame) -> DataFrame:
    """The log's records with the UTC date on which each arrives as ``slice``.

    That is the latest date among its topic partition's records up to its offset. It changes at few offsets:
    these are found first, for each block of offsets, and sent to all tasks. So the records need no shuffle.
    """
    source, block = ["topic", "partition"], F.floor(F.col("offset") / F.lit(OFFSET_BLOCK))
    records = log.select(*ENVELOPE_COLUMNS, block.alias("block"))
    starts = records.groupBy(*source, "block", utc_date("timestamp").alias("day")).agg(F.min("offset").alias("start"))
    in_turn = Window.partitionBy(*source).orderBy("start", F.desc("day"))
    spans = starts.select(
        *source, "block", "start", F.max("day").over(in_turn.rowsBetween(Window.unboundedPreceding, 0)).alias("slice"),
        F.lead("start").over(Window.partitionBy(*source, "block").orderBy("start", F.desc("day"))).alias("end"),
    )
    within = (F.col("offset") >= F.col("start")) & (F.col("end").isNull() | (F.col("offset") < F.col("end")))
    return records.join(F.broadcast(spans), [*source, "block"]).where(within).select(*ENVELOPE_COLUMNS, "slice")


def hold_back(logs: dict[str, DataFrame], folder: str) -> None:
    """Write logs, named and with a ``slice`` column, to wait in ``folder``. Records without a slice stay out."""
    named = [log.select(*ENVELOPE_COLUMNS, F.lit(name).alias("log"), "slice") for name, log in logs.items()]
    records = named[0]
    for more in named[1:]:
        records = records.unionByName(more)
    records = records.where("slice IS NOT NULL").hint("rebalance", "slice", "log")
    records.write.partitionBy("slice").parquet(f"{folder}/{_WAITING}")


def let_in(spark: SparkSession, folder: str) -> Iterator[str]:
    """Let the waiting portions in, in the order of their slices, each when the next is asked for."""
    for name in names_in(spark, f"{folder}/{_WAITING}"):
        if name.startswith("slice="):
            rename(spark, f"{folder}/{_WAITING}/{name}", f"{folder}/{name}")
            yield name.removeprefix("slice=")


def read_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """The portions let into ``folder`` as a stream: the log columns and ``log``, the log's name."""
    make_folder(spark, folder)
    return spark.readStream.schema(_SCHEMA).option("recursiveFileLookup", True).parquet(folder)
