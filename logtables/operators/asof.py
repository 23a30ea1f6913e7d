"""Stream-table joins over stored history.

An event (a rating) is enriched with the table row (a movie version) that was current when
the event happened. Three ways to run the same join:

* :func:`point_in_time_join`: each event sees the version whose validity interval contains
  its time. The table side has one row per version with ``[valid_from, valid_to)``, so
  every event matches at most one version: an equi-join on the key with a range condition,
  never all pairs of a key.
* :func:`snapshot_join`: each event sees the final table, as when the table is fully loaded
  before any event arrives.
* The streaming join in :mod:`logtables.streaming.enrichment`, which equals the first when
  records are processed in time order.

Join rules: keys match as raw bytes; events with a null key or value never match; a version
that is a delete matches nothing, so an event whose current version is a delete is dropped;
only events produce output and duplicates of distinct records stay.

**Plan.** The join key is the record key plus the day: each event meets the versions that
begin on its own day and the one version carried into that day (see :func:`by_day_keys`).
Catalyst plans (key, day) as the join key and the interval test as a join condition. Spark
broadcasts the version side when its estimated or measured (AQE) size is under
``spark.sql.autoBroadcastJoinThreshold``. Otherwise it is a sort-merge join, where a hot key
is already spread over its days and adaptive execution splits skewed partitions further
(``spark.sql.adaptive.skewJoin.enabled``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The day number of a span without a start: before every day of a timestamp.
_BEFORE_ALL_DAYS = -(1 << 30)


def live_versions(versions: DataFrame, value: str = "value") -> DataFrame:
    """Versions that can match: not deletes, and with a non-empty validity interval."""
    return versions.where(
        F.col(value).isNotNull()
        & (F.col("valid_to").isNull() | (F.col("valid_from") < F.col("valid_to")))
    )


def _day(c: Column) -> Column:
    # Day number of a timestamp, without or with time zone; never decreases with time.
    return F.unix_date(F.to_date(c))


def point_in_time_join(
    events: DataFrame,
    versions: DataFrame,
    key: str = "key",
    event_time: str = "timestamp",
    table_columns: dict[str, str] | None = None,
    live: str = "value",
    times: DataFrame | None = None,
) -> DataFrame:
    """Join each event to the live version current at its time.

    ``versions`` has ``key``, ``valid_from``, ``valid_to`` and the columns named in
    ``table_columns`` (source name -> output name); a version whose ``live`` column is null
    is a delete. Event columns keep their names. ``times`` is passed to :func:`by_day_keys`.
    """
    table_columns = table_columns or {"value": "table_value", "offset": "version_offset"}
    v = live_versions(versions, live).select(
        F.col(key).alias("_vkey"),
        F.col("valid_from").alias("_vfrom"),
        F.col("valid_to").alias("_vto"),
        *[F.col(src).alias(dst) for src, dst in table_columns.items()],
    )
    t = F.col(event_time)
    events, v, same_day = by_day_keys(events, v, key, event_time, times)
    inside = (t >= F.col("_vfrom")) & (F.col("_vto").isNull() | (t < F.col("_vto")))
    return events.join(v, same_day & inside, "inner").drop("_vkey", "_vfrom", "_vto", "_vday", "_eday")


def by_day_keys(
    events: DataFrame, spans: DataFrame, key: str, time: str, times: DataFrame | None = None
) -> tuple[DataFrame, DataFrame, Column]:
    """Make (key, day) the join key of events and the spans ``[_vfrom, _vto)`` of ``_vkey``.

    A key's spans must not overlap. Each span belongs to the day it begins on (a null
    ``_vfrom`` is before all days). A span that lasts longer is repeated only for days on which
    its key has events: of the spans begun before such a day, only the last can reach into it.
    So the span side has at most one row per span and one per (key, day) with events, however
    long a span lasts. The last span is carried from day to day over per-day summaries.

    ``times`` holds the events' ``key`` and ``time`` where a cheaper table than ``events`` has
    them, such as the log before its replayed copies were removed.
    """
    columns = spans.columns
    begun = spans.withColumn("_vday", F.coalesce(_day(F.col("_vfrom")), F.lit(_BEFORE_ALL_DAYS)))
    last = begun.groupBy("_vkey", "_vday").agg(
        F.max_by(F.struct(*columns), F.struct("_vfrom")).alias("_last")
    )
    asked = (times if times is not None else events).select(
        F.col(key).alias("_vkey"), _day(F.col(time)).alias("_vday")
    )
    asked = asked.where("_vkey IS NOT NULL AND _vday IS NOT NULL").distinct().withColumn("_asked", F.lit(True))
    earlier = Window.partitionBy("_vkey").orderBy("_vday").rangeBetween(Window.unboundedPreceding, -1)
    carried = (
        last.unionByName(asked, allowMissingColumns=True)
        .withColumn("_carried", F.last("_last", ignorenulls=True).over(earlier))
        .where(F.col("_asked") & (F.col("_carried._vto").isNull() | (_day(F.col("_carried._vto")) >= F.col("_vday"))))
        .where(F.col("_carried").isNotNull())
        .select("_carried.*", "_vday")
    )
    same_day = (F.col(key) == F.col("_vkey")) & (F.col("_eday") == F.col("_vday"))
    return events.withColumn("_eday", _day(F.col(time))), begun.unionByName(carried), same_day


def snapshot_join(
    events: DataFrame,
    table: DataFrame,
    key: str = "key",
    table_columns: dict[str, str] | None = None,
) -> DataFrame:
    """Join each event to the final table row of its key, whatever the times."""
    table_columns = table_columns or {"value": "table_value", "offset": "version_offset"}
    t = table.select(F.col(key).alias("_tkey"), *[F.col(s).alias(d) for s, d in table_columns.items()])
    return events.join(t, F.col(key) == F.col("_tkey"), "inner").drop("_tkey")
