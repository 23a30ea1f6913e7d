"""Session helpers: where jobs keep their working files, and how Python code reaches workers.

Jobs that write (staged logs, streaming checkpoints, sinks, compacted logs) put their files
under the session's checkpoint folder, ``spark.checkpoint.dir``. On a cluster that folder is
on shared, durable storage, so a lost executor or a restarted driver finds the files again.
A cluster session must name that folder; only a local session may run without one.
"""

from __future__ import annotations

import sys
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """The shared folder for this session's working files.

    Reads the checkpoint folder that the cluster set, either through the
    ``spark.checkpoint.dir`` setting or ``SparkContext.setCheckpointDir``. Only a local
    session with neither gets a fresh scratch folder; a cluster session must name one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get(CHECKPOINT_CONF, None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if sc.master.startswith("local"):
        # A single-machine session without a checkpoint folder gets a scratch one.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="logtables-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        f"{CHECKPOINT_CONF} is not set: point it at a folder on shared storage "
        "(HDFS, S3, a cluster file system) before running jobs that write"
    )


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder under the work root, unique to one run."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the work root and read it back.

    This cuts the lineage: later steps read files that survive a lost executor, and Spark knows
    the table's size when it plans their joins.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ship_by_value(module_name: str) -> None:
    """Send a module's functions and classes to Python workers by value.

    Arrow UDFs and stateful processors defined in this package are pickled with their
    code, so executors need not have the package installed.
    """
    from pyspark import cloudpickle

    module = sys.modules[module_name]
    try:
        cloudpickle.register_pickle_by_value(module)
    except ValueError:
        pass
