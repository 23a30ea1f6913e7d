"""Writing a job's result and its quarantine in one pass.

A job whose rows can fail to decode writes them once, split into ``outcome=accepted`` and
``outcome=quarantined`` folders, and reads each side back. The computation runs once, and
the written files cut the lineage: a lost executor later re-reads files instead of
re-running the join.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from logtables.session import new_work_dir

log = logging.getLogger(__name__)

ACCEPTED = "accepted"
QUARANTINED = "quarantined"


def write_with_quarantine(
    spark: SparkSession, rows: DataFrame, name: str, out: str | None = None, error: str = "error"
) -> DataFrame:
    """Write rows to ``out``, split by whether ``error`` is null; returns those without an error.

    Without ``out``, a new folder named after the job is made and logged.
    :func:`read_quarantined` reads the other rows.
    """
    path = out or new_work_dir(spark, name)
    outcome = F.when(F.col(error).isNull(), F.lit(ACCEPTED)).otherwise(F.lit(QUARANTINED))
    rows.withColumn("outcome", outcome).write.partitionBy("outcome").parquet(path)
    log.info("%s written to %s", name, path)
    schema = StructType([*rows.schema.fields, StructField("outcome", StringType())])
    return spark.read.schema(schema).parquet(path).where(F.col("outcome") == ACCEPTED).drop("outcome")


def read_quarantined(spark: SparkSession, out: str) -> DataFrame:
    """The rows that a job or stream set aside in its output folder, with the reason in ``error``."""
    return spark.read.parquet(out).where(F.col("outcome") == QUARANTINED).drop("outcome")
