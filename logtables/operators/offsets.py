"""Which offsets of a log were read before, kept as bitmaps.

A replayed copy of a record has its topic, partition and offset. One bitmap stands for a block of
offsets, one bit each, so remembering a record costs a bit at most, however old it is. Runs of
offsets and runs of gaps are compressed away when the bitmaps are stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtables.sources.envelope import RECORD_ID, tasks_for

BLOCK = ["topic", "partition", "block"]
SEEN_SCHEMA = "topic string, partition int, block bigint, seen binary"


def seen_offsets(records: DataFrame) -> DataFrame:
    """One bitmap for each block of offsets that ``records`` touch."""
    return records.groupBy("topic", "partition", F.bitmap_bucket_number("offset").alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("offset")).alias("seen")
    )


def offset_blocks(records: DataFrame) -> DataFrame:
    """The blocks of offsets that ``records`` touch."""
    return records.select("topic", "partition", F.bitmap_bucket_number("offset").alias("block")).distinct()


def merged_offsets(bitmaps: DataFrame) -> DataFrame:
    """Bitmaps of several readings of a log as one for each block."""
    return bitmaps.groupBy(*BLOCK).agg(F.bitmap_or_agg("seen").alias("seen"))


def unseen_records(records: DataFrame, known: DataFrame) -> DataFrame:
    """The records that no bitmap of ``known`` has. Copies within ``records`` stay.

    Records are named by topic, partition and offset.
    """
    at = F.bitmap_bit_position("offset")
    octet = F.conv(F.hex(F.substring("seen", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    seen = F.coalesce(F.getbit(octet, (at % 8).cast("int")) == 1, F.lit(False))
    placed = records.withColumn("block", F.bitmap_bucket_number("offset"))
    return placed.join(known.select(*BLOCK, "seen"), BLOCK, "left").where(~seen).select(*records.columns)


def new_records(records: DataFrame, known: DataFrame) -> DataFrame:
    """Each record once that no bitmap of ``known`` has.

    Copies meet in tasks whose number follows the size of ``records``, so a stream may also take a
    whole stored log as one micro-batch.
    """
    new, tasks = unseen_records(records, known), tasks_for(records)
    return (new.repartition(tasks, *RECORD_ID) if tasks else new).dropDuplicates(RECORD_ID)
