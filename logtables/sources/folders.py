"""Folders on the file system that Spark itself uses, whatever store it is.

Spark marks a finished write with a ``_SUCCESS`` file, and readers pass over names that begin with
``_``. So a folder can be filled out of sight and then shown at once by giving it its final name,
where the store renames folders in one step.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _at(spark: SparkSession, path: str):
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target


def names_in(spark: SparkSession, path: str) -> list[str]:
    """The names in a folder, in order; none if there is no such folder."""
    system, target = _at(spark, path)
    if not system.exists(target):
        return []
    return sorted(found.getPath().getName() for found in system.listStatus(target))


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether a path names a single file."""
    system, target = _at(spark, path)
    return system.exists(target) and system.getFileStatus(target).isFile()


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write into this folder has finished."""
    system, target = _at(spark, f"{path}/_SUCCESS")
    return system.exists(target)


def make_folder(spark: SparkSession, path: str) -> None:
    """Make a folder, if it is not there yet."""
    system, target = _at(spark, path)
    system.mkdirs(target)


def rename(spark: SparkSession, old: str, new: str) -> None:
    """Give a folder a new name in the same store."""
    system, source = _at(spark, old)
    if not system.rename(source, _at(spark, new)[1]):
        raise OSError(f"{old} could not be renamed to {new}")


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder. Callers pass only folders that they wrote themselves."""
    system, target = _at(spark, path)
    system.delete(target, True)
