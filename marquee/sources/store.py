"""A folder of versioned Parquet tables, published under names in the catalog.

Each write of a table goes to a new version folder and becomes visible only
when its commit file exists, which is made after Spark's own job commit.  A
rerun therefore replaces a table in full, and a failed or interrupted run
leaves the previous version in place.  Readers take the newest committed version;
a store object that has written a table itself goes on reading its own version, so
that another run cannot change the inputs of the steps that follow.

Versions that have been replaced stay on disk, because a running query may still read them.
``superseded`` lists them, so that the owner of the folder can expire them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.sources import files

COMMITS = "_commits"


def write_partitioned(df: DataFrame, path: str, partition_by: str, tie_breaker: str | None = None,
                      mode: str = "errorifexists") -> None:
    """Write ``df`` as Parquet in ``partition_by=value`` folders.

    Range-partitioning on (partition column, tie breaker) first gives each
    task a contiguous slice of one or two partition values: a task writes few
    files, and a month holding far more rows than others is split over
    several tasks instead of landing in one.
    """
    keys = [F.col(partition_by)] + ([F.col(tie_breaker)] if tie_breaker else [])
    (df.repartitionByRange(*keys)
       .sortWithinPartitions(*keys)
       .write.mode(mode).partitionBy(partition_by).parquet(path))


class TableStore:
    """Versioned tables under one root folder (a shared, cluster-wide path)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: dict[str, str] = {}

    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(self, name: str, df: DataFrame, partition_by: str | None = None,
              tie_breaker: str | None = None, version: str | None = None) -> str:
        """Store ``df`` as a new version of table ``name`` and commit it.

        Versions are ordered by name; the default one starts with the time of the write.
        """
        version = f"{version or f'v{int(time.time() * 1000):013d}'}-{uuid.uuid4().hex[:8]}"
        path = f"{self.table_dir(name)}/{version}"
        if partition_by:
            write_partitioned(df, path, partition_by, tie_breaker)
        else:
            df.write.parquet(path)
        files.create(self.spark, f"{self.table_dir(name)}/{COMMITS}/{version}")
        self._written[name] = path
        return path

    def versions(self, name: str) -> list[str]:
        """Committed versions of a table, oldest first."""
        return sorted(files.listing(self.spark, f"{self.table_dir(name)}/{COMMITS}"))

    def superseded(self, name: str) -> list[str]:
        """Folders of committed versions that a newer one has replaced."""
        return [f"{self.table_dir(name)}/{v}" for v in self.versions(name)[:-1]]

    def current_path(self, name: str) -> str | None:
        """Folder of the version to read, None before the first commit."""
        if name in self._written:
            return self._written[name]
        versions = self.versions(name)
        return f"{self.table_dir(name)}/{versions[-1]}" if versions else None

    def read(self, name: str) -> DataFrame:
        path = self.current_path(name)
        if path is None:
            raise FileNotFoundError(f"table {name!r} has no committed version under {self.root}")
        return self.spark.read.parquet(path)

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None

    def publish(self, *names: str) -> None:
        """Make the current version of each table readable in SQL under the table's name.

        The name is a catalog view on the version's folder.  Replacing the view is one catalog
        operation, so a reader sees either the old table or the new one.
        """
        for name in names:
            path = self.current_path(name)
            if path is None:
                raise FileNotFoundError(f"table {name!r} has no committed version under {self.root}")
            create_view(self.spark, name, f"SELECT * FROM parquet.`{path}`")


def create_view(spark: SparkSession, name: str, query: str) -> DataFrame:
    """Create or replace a catalog view, which is computed whenever it is read."""
    spark.sql(f"CREATE OR REPLACE VIEW `{name}` AS {query}")
    return spark.table(name)
