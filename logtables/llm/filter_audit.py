"""How text filters act on each other: what each removes, in every order in which they can be applied.

The documents stream in, a few files at a time. Whether a text repeats that of a smaller id can change when
such an id arrives later. So the stream keeps the smallest id of each text, and takes back what it had
counted for the document that held that place before. What it counts are documents for each part and
each set of failed filters; any order of the filters can be read from those few counts.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logtables.session import new_work_dir, stored
from logtables.sources.envelope import stream_path
from logtables.streaming.sinks import StoredChanges, at_once, run_batches

FILTERS = "ABCDE"
#: The filter that fails for repeated texts. The others depend on a text alone.
REPEATED = FILTERS.index("E")

# A document as the counts see it: its part, the filters it fails for its text alone, and its labels.
_ENTRY = "part string, fails int, good int, toxic int"
_FIRST = "digest binary, first struct<late:boolean,id:bigint,part:string,fails:int,good:int,toxic:int>"
_COUNTS = f"{_ENTRY}, documents bigint"
_KEYS = ["part", "fails", "good", "toxic"]


def with_failed_filters(docs: DataFrame) -> DataFrame:
    """Replace ``text`` by ``fails``, the filters that it fails by itself as bits: A is 1, B 2, C 4, D 8.

    A: under 200 words. B: fewer than half of the words are different. C: over 3 % of the characters are
    capitals A-Z. D: a character of ``#$%&*|``. Words are parted by ASCII white space.
    """
    text, words = F.col("text"), F.array_remove(F.split("text", "[\\x20\\x09-\\x0D]+"), "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", "")).cast("bigint")
    count, different = F.size("words"), F.size(F.array_distinct("words"))
    fails = [
        count < 200, different.cast("bigint") * 100 < count.cast("bigint") * 50,
        capitals * 100 > F.length(text).cast("bigint") * 3, text.rlike("[#$%&*|]"),
    ]
    bits = [F.when(fail, 1 << at).otherwise(0) for at, fail in enumerate(fails)]
    others = [c for c in docs.columns if c != "text"]
    return docs.select("*", words.alias("words")).select(*others, sum(bits[1:], bits[0]).alias("fails"))


def outcome_of_orders() -> list[tuple]:
    """For each set of failed filters, order of the filters and step: what happens there to such a document.

    Rows are ``(fails, filter_order, step, kept, removed, redundant, unique_fails, shapley)``, each 0 or 1 but
    for ``shapley``: in how many of all orders the step's filter removes the document.
    """
    rows, orders = [], ["".join(order) for order in permutations(FILTERS)]
    for fails in range(1 << len(FILTERS)):
        failed = {name for at, name in enumerate(FILTERS) if fails >> at & 1}
        for order in orders:
            for step, name in enumerate(order, 1):
                before, fails_now = failed & set(order[: step - 1]), name in failed
                rows.append((
                    fails, order, step, int(not failed & set(order[:step])), int(fails_now and not before),
                    int(fails_now and bool(before)), int(failed == {name}), len(orders) // len(failed) if fails_now else 0,
                ))
    return rows


def run_counts(docs: DataFrame, labels: DataFrame, root: str) -> StoredChanges:
    """Count a stream of ``(id, text, part)`` to its end; returns the counts for each kind of document.

    ``labels`` has ``id``, ``good`` and ``toxic``. The smallest id of a text comes first, and rows without
    one come last. Of rows that share both text and id, one is the first.
    """
    spark = docs.sparkSession
    firsts = StoredChanges(spark, f"{root}/texts", StructType.fromDDL(_FIRST), ["digest"])
    counts = StoredChanges(spark, f"{root}/counts", StructType.fromDDL(_COUNTS), _KEYS, merge=_added_up)
    entry = F.struct(F.col("id").isNull().alias("late"), "id", *_KEYS)
    repeated = F.col("fails") + (1 << REPEATED)

    def count(batch: DataFrame, batch_id: int) -> None:
        sized = with_failed_filters(batch.withColumn("digest", F.unhex(F.sha2("text", 256)))).join(labels, "id", "left")
        read = stored(sized.fillna(0, ["good", "toxic"]), "audited")
        here = read.groupBy("digest").agg(F.min(entry).alias("here"))
        known = firsts.rows(before=batch_id).withColumnRenamed("first", "old")
        moved = here.join(known, "digest", "left").where("old IS NULL OR here < old")
        # Every document counts as a repetition at first; the first of a text is then moved to its own place,
        # and the document that held that place before is moved back.
        changes = [
            read.select("part", repeated.alias("fails"), "good", "toxic", F.lit(1).alias("documents")),
            *(moved.select("here.*").select("part", to.alias("fails"), "good", "toxic", F.lit(sign).alias("documents"))
              for to, sign in ((repeated, -1), (F.col("fails"), 1))),
            *(moved.where("old IS NOT NULL").select("old.*").select("part", to.alias("fails"), "good", "toxic", F.lit(sign).alias("documents"))
              for to, sign in ((repeated, 1), (F.col("fails"), -1))),
        ]
        delta = changes[0]
        for more in changes[1:]:
            delta = delta.unionByName(more)
        at_once(
            lambda: counts.write(_added_up(delta), batch_id),
            lambda: firsts.write(moved.select("digest", F.col("here").alias("first")), batch_id),
        )

    run_batches(docs, count, f"{root}/checkpoint").awaitTermination()
    return counts


def _added_up(changes: DataFrame) -> DataFrame:
    return changes.groupBy(*_KEYS).agg(F.sum("documents").alias("documents"))


def audit_filters(
    spark: SparkSession, path: str, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    part_col: str = "lang", batches: int = 4,
) -> DataFrame:
    """``(part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost, shapley)``.

    A row for each part, order of the five filters and step, with counts of documents:

    * ``kept`` pass this filter and those before it; ``removed`` pass those before it only;
    * ``redundant`` fail it, but were removed before; ``unique_fails`` fail no other filter;
    * ``good_lost`` and ``toxic_lost`` are removed documents with ``quality`` or ``toxic`` 1 in ``labels``;
    * ``shapley`` is ``removed`` summed over all orders, at whichever step the filter stands.

    The table at ``path`` is read as a stream, in about ``batches`` micro-batches of whole files. A null text or
    part counts as empty, and an empty table gives no rows. ``labels`` should have an id once; of several rows
    the largest values count.
    """
    table = spark.read.parquet(path)
    stream = spark.readStream.schema(table.schema).option("maxFilesPerTrigger", max(1, -(-len(table.inputFiles()) // batches)))
    docs = stream.parquet(stream_path(spark, path)).select(
        F.col(id_col).cast("bigint").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"), F.coalesce(part_col, F.lit("")).alias("part")
    )
    flags = [F.max(F.coalesce((F.col(name) == 1).cast("int"), F.lit(0))) for name in ("quality", "toxic")]
    marked = labels.groupBy(F.col(id_col).cast("bigint").alias("id")).agg(flags[0].alias("good"), flags[1].alias("toxic"))
    counts = run_counts(docs, marked, new_work_dir(spark, "filter-audit")).rows()
    schema = "fails int, filter_order string, step int, kept int, removed int, redundant int, unique_fails int, shapley int"
    outcomes = F.broadcast(spark.createDataFrame(outcome_of_orders(), schema))  # 32 x 600 rows
    found = counts.join(outcomes, "fails").groupBy("part", "filter_order", "step")
    total = {name: F.col(name) for name in ("kept", "removed", "redundant", "unique_fails")}
    total |= {"good_lost": F.col("removed") * F.col("good"), "toxic_lost": F.col("removed") * F.col("toxic"), "shapley": F.col("shapley")}
    return found.agg(*(F.sum(F.col("documents") * c).alias(name) for name, c in total.items()))
