"""Counting over keyed records and text tokens: totals, running totals and pairs.

Totals are grouped aggregates with a map-side partial step, so a hot word or key is
combined before the shuffle. Running totals ("the count so far" at every record) are
computed in time buckets: a window per ``(key, bucket)`` numbers the rows inside a bucket,
a small per-bucket table carries the totals of all earlier buckets, and a join on
``(key, bucket)`` adds them. No key is ever sorted whole in one task; the largest window
holds one key's rows of one bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtables.functions.text import decode_utf8, tokenize
from logtables.functions.time import floor_time


def with_tokens(df: DataFrame, value: str = "value", keep_empty: bool = True) -> DataFrame:
    """Add ``tokens``: the UTF-8 value, repaired, lower-cased and split into words."""
    return df.withColumn("tokens", tokenize(decode_utf8(value), keep_empty=keep_empty))


def explode_tokens(df: DataFrame, tokens: str = "tokens", word: str = "word") -> DataFrame:
    """One row per token with its position from 0; the tokens column is dropped.

    ``posexplode_outer`` plus a filter on the position: a plain ``posexplode`` makes the
    optimizer infer a non-empty-array filter and push the whole tokenizer down to the
    scan, which would tokenize every line twice.
    """
    rest = [c for c in df.columns if c != tokens]
    exploded = df.select(*rest, F.posexplode_outer(tokens).alias("pos", word))
    return exploded.where(F.col("pos").isNotNull())


def count_words(tokens: DataFrame, word: str = "word") -> DataFrame:
    """Occurrences per distinct token."""
    return tokens.groupBy(word).agg(F.count(F.lit(1)).alias("count"))


def running_totals(
    df: DataFrame,
    key: str | list[str],
    order: list[str],
    time: str = "timestamp",
    bucket_seconds: int = 60,
    sums: dict[str, Column] | None = None,
) -> DataFrame:
    """Add ``running_count`` (and ``running_<name>`` for each of ``sums``) per key.

    Rows are ordered by ``order``, whose first column is ``time``. The totals include the
    row itself.
    """
    keys = [key] if isinstance(key, str) else list(key)
    sums = sums or {}
    bucket = "_bucket"
    d = df.withColumn(bucket, floor_time(time, bucket_seconds))
    # Rows without a key or time cannot be ordered; dropping them up front also keeps
    # both branches below the join identical, so Spark reuses one shuffle for them.
    d = d.where(F.col(bucket).isNotNull() & _all_not_null(keys))
    for name, expr in sums.items():
        d = d.withColumn(f"_v_{name}", expr)
    w_in = Window.partitionBy(*keys, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumn("_local_count", F.count(F.lit(1)).over(w_in))
    for name in sums:
        d = d.withColumn(f"_local_{name}", F.sum(f"_v_{name}").over(w_in))

    w_prior = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    # Bucket totals are read off the window's running values (the last row of a bucket
    # holds them), so this branch reuses the window's shuffle instead of re-reading input.
    aggs = [F.max("_local_count").alias("_bcount")] + [
        F.max_by(f"_local_{n}", "_local_count").alias(f"_bsum_{n}") for n in sums
    ]
    prior = d.groupBy(*keys, bucket).agg(*aggs)
    prior = prior.select(
        *keys,
        bucket,
        F.coalesce(F.sum("_bcount").over(w_prior), F.lit(0)).alias("_prior_count"),
        *[F.coalesce(F.sum(f"_bsum_{n}").over(w_prior), F.lit(0)).alias(f"_prior_{n}") for n in sums],
    )
    out = d.join(prior, [*keys, bucket]).withColumn(
        "running_count", F.col("_prior_count") + F.col("_local_count")
    )
    for name in sums:
        out = out.withColumn(f"running_{name}", F.col(f"_prior_{name}") + F.col(f"_local_{name}"))
    drop = [bucket, "_local_count", "_prior_count"]
    for name in sums:
        drop += [f"_v_{name}", f"_local_{name}", f"_prior_{name}"]
    return out.drop(*drop)


def _all_not_null(cols: list[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def adjacent_pairs(tokens: Column | str) -> Column:
    """Array of ``(first, second)`` structs for consecutive elements of an array."""
    t = F.col(tokens) if isinstance(tokens, str) else tokens
    n = F.size(t)
    return F.when(
        n >= 2,
        F.arrays_zip(
            F.slice(t, 1, n - 1).alias("first"),
            F.slice(t, 2, n - 1).alias("second"),
        ),
    ).otherwise(F.array().cast("array<struct<first:string,second:string>>"))


def without_empty(tokens: Column | str) -> Column:
    """The token array with empty tokens removed."""
    t = F.col(tokens) if isinstance(tokens, str) else tokens
    return F.filter(t, lambda x: x != F.lit(""))
