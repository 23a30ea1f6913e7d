"""Jobs that decode whole logs into typed tables and encode typed tables into logs.

Decoding flags an undecodable payload (``corrupt``) instead of failing; ``strict=True`` makes
the job fail at the first undecodable value instead, as a compiled deserializer would.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtables.functions.keys import long_to_bytes
from logtables.functions.protobuf import MOVIE, RATING, FieldSpec, decode_payload, encode_payload, payload_fields, spec_from_rows, wire_type
from logtables.operators.staging import as_log
from logtables.plans.logs import decoded_records
from logtables.session import new_work_dir
from logtables.sources.envelope import distinct_records, read_log, read_table, table_path

CATALOG_TOPIC = "catalog.movies"


def decoded(c: Column | str, spec: tuple[FieldSpec, ...], strict: bool = False) -> Column:
    """Decode a payload column; in strict mode an undecodable value fails the job."""
    m = decode_payload(c, spec)
    if not strict:
        return m
    failure = F.raise_error(F.concat(F.lit("undecodable payload: "), m.getField("error")))
    return F.when(m.getField("error").isNotNull(), failure).otherwise(m)

def decode_log(log: DataFrame, spec: tuple[FieldSpec, ...], strict: bool = False) -> DataFrame:
    """Every distinct record's payload as typed columns, with ``corrupt`` for undecodable ones."""
    records = distinct_records(log.select("topic", "partition", "offset", "value"))
    d = records.withColumn("m", decoded("value", spec, strict))
    fields = [F.col(f"m.{name}").alias(name) for name, _, _ in spec]
    return d.select("partition", "offset", *fields, F.col("m.error").isNotNull().alias("corrupt"))


def decode_movie_log(spark: SparkSession, base_dir: str, strict: bool = False) -> DataFrame:
    """Every movie payload decoded into id, title and release_year, flagging undecodable ones."""
    return decode_log(read_log(spark, table_path(base_dir, "movie_log")), MOVIE, strict)


def decode_rating_log(spark: SparkSession, base_dir: str, strict: bool = False) -> DataFrame:
    """Every rating payload decoded into id and rating, flagging undecodable ones."""
    return decode_log(read_log(spark, table_path(base_dir, "rating_log")), RATING, strict)


def message_spec(spark: SparkSession, base_dir: str, message: str) -> tuple[FieldSpec, ...]:
    """A message's fields from the field table; a handful of schema rows, read once."""
    rows = read_table(spark, base_dir, "message_fields").where(F.col("message") == message).collect()
    if not rows:
        raise ValueError(f"no fields for message {message!r}")
    return spec_from_rows(rows)


def decode_by_descriptor(
    spark: SparkSession, base_dir: str, log_name: str = "movie_log", message: str = "Movie", strict: bool = False
) -> DataFrame:
    """Decode any log with a message schema given at run time as rows of the field table."""
    spec = message_spec(spark, base_dir, message)
    return decode_log(read_log(spark, table_path(base_dir, log_name)), spec, strict)


def encode_movie_catalog(spark: SparkSession, base_dir: str, partitions: int = 8) -> DataFrame:
    """Publish the typed catalog as a keyed log: the id as an 8-byte key, a Movie value.

    The log is written in the envelope schema, keys hash-partitioned into ``partitions``;
    offsets are unique. Returns every catalog row with its encoding.
    """
    catalog = read_table(spark, base_dir, "movie_catalog").select("id", "title", "release_year")
    encoded = catalog.select(
        "id",
        "title",
        "release_year",
        long_to_bytes("id").alias("key"),
        encode_payload(F.struct("id", "title", "release_year"), MOVIE).alias("value"),
    )
    as_log(encoded, CATALOG_TOPIC, partitions).write.parquet(new_work_dir(spark, "movie-catalog-log"))
    return encoded


def encode_rating_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed ratings encoded back into Rating payloads, the inverse of decoding the log."""
    rows = decode_rating_log(spark, base_dir).where(~F.col("corrupt") & F.col("id").isNotNull())
    return rows.select("partition", "offset", encode_payload(F.struct("id", "rating"), RATING).alias("value"))


def payload_schema_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fields that producers really send, next to the declared message schemas.

    One row per message, field number and wire type in use. ``undeclared`` fields are not in the
    field table and ``retyped`` ones are sent with another wire type than declared. Payloads that
    do not decode are left out.
    """
    used = []
    for message, name in {"Movie": "movie_log", "Rating": "rating_log"}.items():
        records = decoded_records(spark, base_dir, name).where(F.col("value").isNotNull() & F.col("m.error").isNull())
        fields = records.select("timestamp", F.inline(payload_fields("value")))
        used.append(
            fields.groupBy(F.lit(message).alias("message"), "tag", "wire_type").agg(
                F.count(F.lit(1)).alias("records"),
                F.min("timestamp").alias("first_time"),
                F.max("timestamp").alias("last_time"),
            )
        )
    declared = read_table(spark, base_dir, "message_fields").select(
        "message", "tag", "field", wire_type(F.col("field_type")).alias("declared_type")
    )
    status = (
        F.when(F.col("field").isNull(), "undeclared")
        .when(F.col("declared_type") != F.col("wire_type"), "retyped")
        .otherwise("declared")
    )
    return used[0].union(used[1]).join(declared, ["message", "tag"], "left").select(
        "message", "tag", "wire_type", "field", status.alias("status"), "records", "first_time", "last_time"
    )
