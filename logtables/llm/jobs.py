"""Jobs over the tables of a folder: each applies one operator to a whole table.

Every job takes a SparkSession and the folder that holds the tables, and returns a DataFrame with
one row per document, page or vector.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtables.llm import (
    exact_dedup, filter_audit, language, packing, pieces, private_data, sharding, simhash, token_counts, url_filter, vector_dedup, warc, whitening,
)
from logtables.session import new_work_dir
from logtables.sources.envelope import table_path

#: A BPE model with byte fallback in the folder that TOKENIZER_DIR names.
PIECE_MODEL = "piece_bpe_32k.model"
#: Bytes of text in one training sequence.
SEQUENCE_BYTES = 4096
SHARDS = 40
#: Bytes that a document takes in a shard besides its text.
ROW_BYTES = 16
URL_RULES = [
    url_filter.Entry("allow", "org"),
    url_filter.Entry("block", "example.org", "/es/"),
    url_filter.Entry("block", "example.org", "/en/1"),
    url_filter.Entry("allow", "com", "/fr/"),
    url_filter.Entry("block", "com", "/de/"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def _model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash and the group of near duplicates it belongs to."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Each document encoded to SentencePiece ids and decoded again: id count and digests of both."""
    docs = _table(spark, folder, "documents")
    encoded = docs.select("doc_id", pieces.encode_pieces(spark, F.col("text"), _model_path()).alias("ids"))
    decoded = encoded.select("doc_id", "ids", pieces.decode_pieces(spark, F.col("ids"), _model_path()).alias("decoded"))
    return decoded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's URL judged by the allow and block list."""
    pages = _table(spark, folder, "pages").select(
        "page_id", url_filter.url_host(F.col("url")).alias("host"), url_filter.url_path(F.col("url")).alias("path")
    )
    judged = url_filter.judge_urls(spark, F.col("host"), F.col("path"), URL_RULES)
    return pages.withColumn("judged", judged).select("page_id", "host", "path", "judged.*")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in shards of nearly equal bytes, cut by source, language, length and id."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, folder, "documents").select(
        "doc_id", "source", "lang", F.length("text").alias("points"),
        (F.octet_length(text) + ROW_BYTES).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"),
    )
    dimensions = {
        "source": sharding.category(F.col("source")), "lang": sharding.category(F.col("lang")),
        "length": sharding.magnitude(F.col("points")),
    }
    return sharding.with_slots(sharding.kd_shards(docs, SHARDS, "doc_id", "size", dimensions, ("text_crc32",))).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many unigram tokens each document has."""
    return token_counts.token_counts(_table(spark, folder, "documents"), _model_path())


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document goes in training sequences that hold no source and no text twice."""
    return pack_texts(_table(spark, folder, "documents"))


def pack_texts(docs: DataFrame, apart_col: str | None = None) -> DataFrame:
    """Pack documents by the bytes of their texts; equal texts form a group of duplicates.

    Documents that differ in ``apart_col``, if given, never share a sequence.
    """
    text = F.coalesce("text", F.lit(""))
    sized = docs.select("doc_id", "source", *([apart_col] if apart_col else []), F.octet_length(text).alias("size"), F.xxhash64(text).alias("cluster"))
    return packing.pack_documents(sized, SEQUENCE_BYTES, apart_col=apart_col)


def vector_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector's number of near duplicates and the group it belongs to."""
    return vector_dedup.near_duplicate_vectors(_table(spark, folder, "embeddings"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays for each group of equal texts, with a digest of the compared text."""
    digest = F.sha2(exact_dedup.normalised(F.col("text")), 256)
    return exact_dedup.exact_duplicates(_table(spark, folder, "documents"), carry={"text_sha256": digest})


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, equal payloads once, and describe the records read back."""
    warc.register(spark)
    path = new_work_dir(spark, "warc")
    warc.page_records(_table(spark, folder, "pages")).write.format("warc").mode("append").save(path)
    records = spark.read.format("warc").load(path)
    response = F.col("record_type") == "response"
    return records.select(
        warc.page_number(F.col("record_id")).cast("bigint").alias("page_id"),
        F.when(response, F.length("payload").cast("bigint")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(response, F.sha1("payload")).otherwise(F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
        "record_type", F.when(~response, warc.page_number(F.col("refers_to")).cast("bigint")).alias("refers_to"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, by a network that learned from two thirds of the documents."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    network = language.fit_languages(docs.where(~held_out))
    found = language.identify_languages(docs, network)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def private_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and a digest of what is known by form, and all spans."""
    found = private_data.find_private_data(_table(spark, folder, "documents"))
    kinds = private_data.KINDS
    by_form = F.filter("spans", lambda span: ~span["learned"])

    def written(spans: Column | str) -> Column:
        names = F.array(*(F.lit(kind) for kind in kinds))
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")

    held = F.transform(by_form, lambda span: span["kind"])
    counts = [(F.size(held) - F.size(F.array_remove(held, k))).cast("bigint").alias(f"n_{kind}") for k, kind in enumerate(kinds)]
    return found.select("doc_id", *counts, F.sha2(written(by_form), 256).alias("base_sha256"), written("spans").alias("spans"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from all documents, for each language and order of the filters."""
    return filter_audit.audit_filters(spark, table_path(folder, "documents"), _table(spark, folder, "labels"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding in the four strongest directions of all, scaled to variance one."""
    return whitening.whiten_vectors(_table(spark, folder, "embeddings"))
