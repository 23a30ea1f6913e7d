"""A stored table with one row per key, kept in buckets so that an update rewrites few of them.

A key's hash picks its bucket. An update reads and writes only the buckets that its keys fall in, as a
new version beside the old ones:

    <path>/version=<n>/bucket=<b>/...

The newest finished version of a bucket counts. A version that a crash left unfinished is passed over,
so readers see an update whole or not at all, and the update can simply run again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logtables.sources.folders import is_complete, names_in, remove


class BucketedTable:
    """The table under ``path`` with the columns of ``schema``, in ``buckets`` buckets by ``key``.

    The number of buckets belongs to the stored table and must stay the same. One writer at a time.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, key: str, buckets: int = 64):
        self._spark, self._path, self._schema, self._key, self._buckets = spark, path, schema, key, buckets
        self._own: set[str] = set()  # bucket folders written by this object
        self._replaced: list[str] = []  # those that the last update took the place of

    def rows(self) -> DataFrame:
        """The whole table."""
        return self._read(sorted(self.folders().values()))

    def folders(self) -> dict[int, str]:
        """Where each bucket's newest version lies. A bucket that never had a row has none."""
        newest: dict[int, str] = {}
        for version in self._versions():
            folder = f"{self._path}/version={version}"
            if is_complete(self._spark, folder):
                newest |= {int(name.removeprefix("bucket=")): f"{folder}/{name}"
                           for name in names_in(self._spark, folder) if name.startswith("bucket=")}
        return newest

    def update(self, changes: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame]) -> list[int]:
        """Replace the buckets of the changes' keys by ``merge(stored rows, changes)``; returns those buckets.

        ``merge`` must keep at least one row for every stored key. The changes are read twice: once for the
        numbers of their buckets, of which there are at most ``buckets``, and once to merge them.
        """
        touched = [row[0] for row in changes.select(self._bucket().alias("bucket")).distinct().collect()]
        if not touched:
            return []
        before = self.folders()
        old = [before[bucket] for bucket in sorted(touched) if bucket in before]
        folder = f"{self._path}/version={max(self._versions(), default=-1) + 1}"
        merged = merge(self._read(old), changes).select(*self._schema.names, self._bucket().alias("bucket"))
        merged.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(folder)
        # A reader may still hold what the last update replaced, so that goes one update later.
        for replaced in self._replaced:
            remove(self._spark, replaced)
        self._replaced = [name for name in old if name in self._own]
        self._own |= {f"{folder}/bucket={bucket}" for bucket in touched}
        return sorted(touched)

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self._key), F.lit(self._buckets)).cast("int")

    def _versions(self) -> list[int]:
        names = names_in(self._spark, self._path)
        return sorted(int(name.removeprefix("version=")) for name in names if name.startswith("version="))

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self._spark.createDataFrame([], self._schema)
        return self._spark.read.schema(self._schema).parquet(*folders)
