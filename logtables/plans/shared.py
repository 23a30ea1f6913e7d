"""Jobs over the shared events and documents tables, in the roles of a changelog and a log.

``events`` rows with ``event_type`` 'signup' are upserts of a user's state (the state is
``value``), 'error' rows delete it, and 'purchase' rows are the facts to enrich.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtables.operators.asof import point_in_time_join
from logtables.operators.changelog import latest_by_key, with_effective_time
from logtables.sources.envelope import read_table

# DuckDB reference SQL over views named after the tables.
_CHANGES = """(SELECT DISTINCT user_id, event_id, ts, value, event_type = 'error' AS deleted FROM events
  WHERE event_type IN ('signup', 'error') AND user_id IS NOT NULL)"""

LATEST_USER_STATE_SQL = f"""
SELECT user_id, event_id, ts, value FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY event_id DESC) AS rn FROM {_CHANGES})
WHERE rn = 1 AND NOT deleted
"""

EVENT_STATE_ASOF_JOIN_SQL = f"""
SELECT event_id, user_id, value, version_id, table_value FROM (
  SELECT f.event_id, f.user_id, f.value, c.event_id AS version_id, c.value AS table_value, c.deleted,
         row_number() OVER (PARTITION BY f.fact_row ORDER BY c.ts DESC, c.event_id DESC) AS rn
  FROM (SELECT row_number() OVER () AS fact_row, * FROM events
        WHERE event_type = 'purchase' AND user_id IS NOT NULL) f
  JOIN {_CHANGES} c ON f.user_id = c.user_id AND c.ts <= f.ts)
WHERE rn = 1 AND NOT deleted
"""


def user_changes(spark: SparkSession, base_dir: str, distinct: bool = True) -> DataFrame:
    """State changes per user: upserts carry ``value``; ``deleted`` marks deletes.

    Identical repeated rows are one change; ``distinct=False`` keeps them, for uses that
    repeated rows cannot change (the latest change per user), which then need no shuffle
    to remove them.
    """
    events = read_table(spark, base_dir, "events")
    changes = events.where(F.col("event_type").isin("signup", "error") & F.col("user_id").isNotNull())
    changes = changes.select(
        "user_id", "event_id", "ts", "value", (F.col("event_type") == "error").alias("deleted")
    )
    return changes.distinct() if distinct else changes


def latest_user_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's latest state: the change with the largest event_id, unless a delete."""
    latest = latest_by_key(
        user_changes(spark, base_dir, distinct=False),
        key="user_id",
        order="event_id",
        columns=["event_id", "ts", "value", "deleted"],
        keep_deletes=True,
    )
    return latest.where(~F.col("deleted")).select("user_id", "event_id", "ts", "value")


def event_state_asof_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each purchase joined to the user's state current at purchase time.

    A change is current from its time until the user's next change in (ts, event_id)
    order; a purchase meets the change whose interval holds its time, and a delete or no
    change drops it. Repeated purchase rows repeat.
    """
    changes = user_changes(spark, base_dir)
    day = F.unix_date(F.to_date("ts"))
    versions = with_effective_time(changes, key="user_id", order=["ts", "event_id"], time="ts", block_of=day)
    versions = versions.withColumn("state", F.when(~F.col("deleted"), F.struct("value")))
    facts = read_table(spark, base_dir, "events").where(
        (F.col("event_type") == "purchase") & F.col("user_id").isNotNull()
    ).select("event_id", "user_id", "ts", "value")
    joined = point_in_time_join(
        facts, versions, key="user_id", event_time="ts",
        table_columns={"state": "table_state", "event_id": "version_id"},
        live="state",
    )
    return joined.select(
        "event_id", "user_id", "value", "version_id", F.col("table_state.value").alias("table_value")
    )
