"""What streams write: tables kept as their changes, and append-only outputs.

Both are written by ``foreachBatch``, one folder per micro-batch. A micro-batch that runs again after
a crash writes the same folder again, and readers pass over a folder whose write has not finished. So
every row appears exactly once, across restarts too.

**Stored changes.** A table is published as the new rows of the keys that changed. From time to time
all earlier changes are folded into a base with one row per key, so a read touches the base and a
bounded number of later folders, however long the stream has run.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from logtables.sources.folders import is_complete, make_folder, names_in, remove

BATCH_COLUMN = "batch_id"
TO_THE_END = {"availableNow": True}
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, backed up to the checkpoint).

    State grows with distinct keys; RocksDB keeps it off the JVM heap. The provider of a
    query is fixed by its first checkpoint.
    """
    spark.conf.set(STATE_PROVIDER_CONF, ROCKSDB_PROVIDER)


def _batch_folder(path: str, batch_id: int) -> str:
    return f"{path}/{BATCH_COLUMN}={batch_id}"


def _written_batches(spark: SparkSession, path: str) -> list[int]:
    """The micro-batches whose folders are complete. Only the newest can be unfinished."""
    prefix = f"{BATCH_COLUMN}="
    found = sorted(int(name.removeprefix(prefix)) for name in names_in(spark, path) if name.startswith(prefix))
    while found and not is_complete(spark, _batch_folder(path, found[-1])):
        found.pop()
    return found


def _read_batches(spark: SparkSession, path: str, schema: StructType, batches: list[int]) -> DataFrame:
    full = StructType([*schema.fields, StructField(BATCH_COLUMN, LongType())])
    if not batches:
        # Spark knows that this is empty and leaves it out of a plan.
        return spark.range(0).select(*(F.lit(None).cast(field.dataType).alias(field.name) for field in full))
    return spark.read.schema(full).option("basePath", path).parquet(*(_batch_folder(path, n) for n in batches))


class StoredChanges:
    """A table with one row per key, stored as what each micro-batch adds to it.

    ``merge`` makes the table from such rows and their ``batch_id``. By default each key's last row counts.
    It must give the same when some of the rows were merged before.
    ``fold_after`` is the number of micro-batches after which they are folded into a new base. Folding
    runs before a micro-batch is written and takes in earlier ones only, which are final. A base that a
    crash left unfinished is passed over, and the restarted micro-batch makes it again. Folders that
    this object wrote are removed one folding after a base has taken their place.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, keys: list[str], fold_after: int = 16,
                 merge: Callable[[DataFrame], DataFrame] | None = None):
        self._spark, self._schema, self._fold_after = spark, schema, fold_after
        self._keys, self._merge = keys, merge or (lambda changes: current_rows(changes, keys))
        self._base, self._changes = f"{path}/base", f"{path}/changes"
        self._own: dict[int, str] = {}  # folders of changes written by this object
        self._covered: list[str] = []  # those that a base has replaced

    def changes(self, before: int | None = None) -> DataFrame:
        """The base's rows and every later change, with ``batch_id``; of batches ``before`` one, if given."""
        base, later = self._parts(before)
        return _read_batches(self._spark, self._base, self._schema, base).unionByName(
            _read_batches(self._spark, self._changes, self._schema, later)
        )

    def rows(self, before: int | None = None, of: DataFrame | None = None) -> DataFrame:
        """The table after all batches, or those ``before`` one. With ``of``, only the keys in it are merged."""
        changes = self.changes(before)
        return self._merge(changes if of is None else changes.join(of, self._keys, "left_semi"))

    def write(self, updates: DataFrame, batch_id: int) -> None:
        """Store what a micro-batch adds, a key once."""
        if len(self._parts(batch_id)[1]) >= self._fold_after:
            self._fold(batch_id)
        folder = _batch_folder(self._changes, batch_id)
        updates.select(*self._schema.names).write.mode("overwrite").parquet(folder)
        self._own[batch_id] = folder

    def _parts(self, before: int | None) -> tuple[list[int], list[int]]:
        """The newest complete base, and the batches that came after it."""
        allowed = float("inf") if before is None else before
        base = [n for n in _written_batches(self._spark, self._base) if n < allowed][-1:]
        covered = base[0] if base else -1
        return base, [n for n in _written_batches(self._spark, self._changes) if covered < n < allowed]

    def _fold(self, before: int) -> None:
        last = self._parts(before)[1][-1]
        self.rows(before).select(*self._schema.names).write.mode("overwrite").parquet(_batch_folder(self._base, last))
        for folder in self._covered:
            remove(self._spark, folder)
        self._covered = [self._own.pop(n) for n in sorted(self._own) if n <= last]


def current_rows(changes: DataFrame, keys: list[str], drop_nulls_in: str | None = None) -> DataFrame:
    """Reduce changes to each key's last row; a key appears once per batch.

    With ``drop_nulls_in``, a last row whose column is null (a delete) removes the key.
    """
    cols = [c for c in changes.columns if c not in keys and c != BATCH_COLUMN]
    last = changes.groupBy(*keys).agg(
        F.max_by(F.struct(*cols), F.col(BATCH_COLUMN)).alias("_last")
    ).select(*keys, "_last.*")
    if drop_nulls_in:
        last = last.where(F.col(drop_nulls_in).isNotNull())
    return last


def write_batch(rows: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Append a micro-batch's rows to an output. Written again, they take their own place."""
    rows.write.mode("overwrite").partitionBy(*(partition_by or [])).parquet(_batch_folder(path, batch_id))


def read_appended(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Every row that finished micro-batches appended to an output."""
    return _read_batches(spark, path, StructType.fromDDL(schema), _written_batches(spark, path)).drop(BATCH_COLUMN)


def at_once(*writes: Callable[[], None]) -> None:
    """Run writes that do not depend on each other side by side, so that small ones need not queue."""
    with ThreadPoolExecutor(len(writes)) as pool:
        for done in [pool.submit(write) for write in writes]:
            done.result()


def finished_once(spark: SparkSession, process: Callable[[DataFrame, int], None], checkpoint: str) -> Callable[[DataFrame, int], None]:
    """``process`` for :func:`run_batches`, without a micro-batch that it finished before a restart.

    A query that stops after its writes but before Spark's commit gets the same micro-batch again. An empty
    folder marks the last finished one. It lies in the checkpoint, so a new checkpoint starts from nothing.
    """
    marks, own = f"{checkpoint}/finished", []

    def process_once(batch: DataFrame, batch_id: int) -> None:
        if str(batch_id) in names_in(spark, marks):
            return
        process(batch, batch_id)
        own.append(f"{marks}/{batch_id}")
        make_folder(spark, own[-1])
        for earlier in own[:-1]:
            remove(spark, earlier)
            own.remove(earlier)

    return process_once


def run_batches(
    stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str, trigger: dict | None = None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that hands every micro-batch and its number to ``process``."""
    use_rocksdb_state(stream.sparkSession)
    writer = stream.writeStream.outputMode(mode).foreachBatch(process).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or TO_THE_END)).start()


def updates_never_fall(changes: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Rows where a key's published value is below its previous publication (should be none)."""
    w = Window.partitionBy(*keys).orderBy(BATCH_COLUMN)
    return changes.withColumn("_prev", F.lag(value).over(w)).where(F.col(value) < F.col("_prev"))
