"""Marker files on the cluster's file system, made and listed without a Spark job."""

from __future__ import annotations

import time

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    sc = spark.sparkContext
    resolved = sc._jvm.org.apache.hadoop.fs.Path(path)
    return resolved.getFileSystem(sc._jsc.hadoopConfiguration()), resolved


def create(spark: SparkSession, path: str) -> bool:
    """Create an empty file and its folder; False if the file exists.  Of several callers one gets True."""
    fs, resolved = _resolve(spark, path)
    fs.mkdirs(resolved.getParent())
    return fs.createNewFile(resolved)


def listing(spark: SparkSession, folder: str) -> dict[str, float]:
    """Names in a folder with their modification times in seconds; empty for a missing folder."""
    fs, resolved = _resolve(spark, folder)
    if not fs.exists(resolved):
        return {}
    return {s.getPath().getName(): s.getModificationTime() / 1000 for s in fs.listStatus(resolved)}


def touch(spark: SparkSession, path: str) -> None:
    """Set a file's modification time to now."""
    fs, resolved = _resolve(spark, path)
    fs.setTimes(resolved, int(time.time() * 1000), -1)
