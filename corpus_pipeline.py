"""Turns a raw document table into packed training sequences, stage by stage.

``STAGES`` names the steps in order. Each takes ``(spark, docs, folder)`` and returns a DataFrame,
which ``run`` writes and reads again before the next step. Every stage but the last returns
documents with all their columns; the last returns where each document goes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtables.llm import exact_dedup, jobs, language, simhash
from logtables.session import stored
from logtables.sources.envelope import table_path


def name_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Set each document's ``lang`` to the language of its text; drop those without a letter, which are in none.

    The given languages only teach the network. If there are none to learn from, every document is ``und`` and stays.
    """
    found = docs.select("*", language.language_of(spark, F.col("text"), language.fit_languages(docs)).alias("_found"))
    named = [F.col("_found.lang_pred").alias(name) if name == "lang" else F.col(f"`{name}`") for name in docs.columns]
    return found.where("_found.has_letter").select(*named)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents that differ in white space at most, keep the longest."""
    return _keep(docs, exact_dedup.exact_duplicates(docs).where("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents whose fingerprints are linked, keep the one with the smallest id."""
    return _keep(docs, simhash.near_duplicates(docs).where("doc_id <=> component_id"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place every document in a training sequence, each sequence in one language."""
    return jobs.pack_texts(docs, apart_col="lang")


def _keep(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The documents whose ids are kept. The list grows with the table, so it is never broadcast.

    Rows with the same id stay or go together, and so do all rows without one.
    """
    ids = kept.select(F.col("doc_id").alias("kept_id")).hint("merge")
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["kept_id"]), "left_semi")


STAGES = [
    ("language ID", name_languages),
    ("exact dedup", drop_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's ``documents`` table."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
