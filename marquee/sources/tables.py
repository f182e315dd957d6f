"""Reading the landed source tables of a warehouse folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CAMPAIGN_RAW = "campaign_raw"
CAMPAIGN_MESSAGES = "campaign_messages"
BANK_CONTACTS = "bank_contacts"
CATALOG = "catalog:"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A Parquet table ``<base_dir>/<name>.parquet``; filters and projections push into the scan.

    With ``catalog:<database>`` in place of a folder, the catalog table of that name is read.
    """
    if base_dir.startswith(CATALOG):
        return spark.table(f"{base_dir[len(CATALOG):]}.{name}")
    return spark.read.parquet(table_path(base_dir, name))


def campaign_raw(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, CAMPAIGN_RAW)


def campaign_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, CAMPAIGN_MESSAGES)


def bank_contacts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, BANK_CONTACTS)
