"""Event-time series per key: activity sessions and decayed scores.

Sessions are cut where a key's events are more than ``gap`` apart. The previous event of a
row is found inside its time bucket by a window over ``(key, bucket)``; the first row of a
bucket takes the last time of the key's previous non-empty bucket from a small per-bucket
table. Session numbers are then running counts of session starts, computed the same way
(see :func:`logtables.operators.counting.running_totals`). A hot key is spread over its
buckets and never sorted whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtables.functions.time import floor_time
from logtables.operators.counting import running_totals


def sessions(
    df: DataFrame,
    key: str,
    time: str = "timestamp",
    tiebreak: list[str] | None = None,
    gap_seconds: int = 1800,
    bucket_seconds: int = 3600,
) -> DataFrame:
    """One row per session of each key: ``first_time``, ``last_time`` and ``events``.

    An event joins the current session when it comes at most ``gap_seconds`` after the
    previous one; equal times are always in one session.
    """
    tiebreak = tiebreak or []
    order = [time, *tiebreak]
    d = df.withColumn("_bucket", floor_time(time, bucket_seconds)).where(
        F.col(key).isNotNull() & F.col("_bucket").isNotNull()
    )
    w = Window.partitionBy(key, "_bucket").orderBy(*order)
    d = d.withColumn("_prev", F.lag(time).over(w))
    w_b = Window.partitionBy(key).orderBy("_bucket")
    last_before = (
        d.groupBy(key, "_bucket")
        .agg(F.max(F.greatest(F.col(time), F.col("_prev"))).alias("_bmax"))
        .withColumn("_prev_bucket_max", F.lag("_bmax").over(w_b))
        .drop("_bmax")
    )
    d = d.join(last_before, [key, "_bucket"])
    prev = F.coalesce(F.col("_prev"), F.col("_prev_bucket_max"))
    gap = F.unix_micros(F.col(time)) - F.unix_micros(prev)
    start = F.when(prev.isNull() | (gap > F.lit(gap_seconds * 1_000_000)), 1).otherwise(0)
    d = d.withColumn("_start", start).drop("_bucket", "_prev", "_prev_bucket_max")
    numbered = running_totals(d, key, order, time=time, bucket_seconds=bucket_seconds, sums={"start": F.col("_start")})
    return numbered.groupBy(key, F.col("running_start").alias("session")).agg(
        F.min(time).alias("first_time"),
        F.max(time).alias("last_time"),
        F.count(F.lit(1)).alias("events"),
    )


def decay_weight(time: Column, reference: Column, half_life_seconds: float) -> Column:
    """``2 ** -(reference - time) / half_life``, with the difference in fractional seconds."""
    age = (F.unix_micros(reference) - F.unix_micros(time)) / F.lit(1_000_000.0)
    return F.pow(F.lit(2.0), -age / F.lit(float(half_life_seconds)))
