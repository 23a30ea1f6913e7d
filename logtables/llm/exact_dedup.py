"""Exact duplicates by progressive refinement: length, then a hash of the beginning, then of the whole.

Only DataFrame functions are used. Texts count as equal when they are identical without ASCII
white space.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtables.session import stored

#: Characters hashed in the second step.
PREFIX = 64


def normalised(text: Column) -> Column:
    """The text without space, tab, line feed, vertical tab, form feed and carriage return."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), "[\\x20\\x09-\\x0D]+", "")


def _shared(rows: DataFrame, *keys: str) -> DataFrame:
    """The keys that more than one row has."""
    return rows.groupBy(*keys).agg(F.sum("rows").alias("rows")).where("rows > 1")


def shared_beginnings(narrow: DataFrame) -> DataFrame:
    """``(size, start)`` of more than one row: first by length, then by hashed beginning."""
    begun = stored(narrow.groupBy("size", "start").agg(F.count("*").alias("rows")), "beginnings")
    lengths = _shared(begun, "size").select("size")
    return _shared(begun.join(lengths, "size", "left_semi"), "size", "start").select("size", "start")


def surviving_texts(sized: DataFrame, groups: DataFrame) -> DataFrame:
    """The texts that may have an equal one."""
    return sized.join(groups, ["size", "start"], "left_semi")


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", carry: dict[str, Column] | None = None
) -> DataFrame:
    """``(id_col, keep_id, group_size, kept)`` for every row, and the columns to ``carry`` along by name.

    Of equal texts, the row with the most code points in its original text stays, then the one
    with the smallest id. Null counts as empty, and all empty texts are equal. A null id comes after
    all others. Rows are told apart by id alone: those that share one, or have none, are all ``kept``
    if one of them is the row that stays.

    The first pass reads lengths and hashed beginnings into a narrow table. Only texts that share both are
    read again and hashed whole. Spark sends the list of shared beginnings to the texts while it is short;
    beyond that it moves the texts that may be on it.
    """
    text = normalised(F.col(text_col))
    carried = {name: f"carried{i}" for i, name in enumerate(carry or {})}
    sized = docs.select(
        F.col(id_col).alias("id"),
        F.length(F.coalesce(F.col(text_col).cast("string"), F.lit(""))).alias("points"),
        text.alias("text"), *(carry[name].alias(held) for name, held in carried.items()),
    ).select("*", F.length("text").alias("size"), F.xxhash64(F.substring("text", 1, PREFIX)).alias("start"))
    narrow = stored(sized.drop("text"), "beginnings")
    groups = stored(shared_beginnings(narrow), "shared")  # so Spark knows its size when it plans the join with the texts
    hashed = stored(surviving_texts(sized, groups).select("id", "points", F.sha2("text", 256).alias("content"), *carried.values()), "contents")
    best = F.max_by("id", F.struct("points", -F.col("id")))
    kept = hashed.groupBy("content").agg(best.alias("keep_id"), F.count("*").alias("group_size"))
    grouped = hashed.join(kept, "content").select("id", "keep_id", "group_size", *carried.values())
    one = F.lit(1).cast("bigint")
    alone = narrow.join(groups, ["size", "start"], "left_anti").select("id", F.col("id").alias("keep_id"), one.alias("group_size"), *carried.values())
    return grouped.union(alone).select(
        F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        *(F.col(held).alias(name) for name, held in carried.items()),
    )
