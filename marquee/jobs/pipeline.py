"""Landing, incremental and end-to-end batch queries, and the CSV and preview outputs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.jobs.sqlparts import CLEAN_CTE
from marquee.jobs.warehouse import clean
from marquee.plans import deliveries as D
from marquee.plans import warehouse as plan
from marquee.plans.withdrawal import DeliveredWarehouse
from marquee.schema import CLEAN_COLUMNS, CLEAN_SCHEMA, RAW_DATA_COLUMNS
from marquee.session import run_dir, warehouse_dir
from marquee.sources import tables
from marquee.sources.csv import CSV_OPTIONS, read_csv, write_csv
from marquee.sources.store import TableStore, write_partitioned

DATA = ", ".join(RAW_DATA_COLUMNS)
# Campaign rows for which a table that grows by deliveries gets one more bucket.
ROWS_PER_BUCKET = 1_000_000
# Deliveries that are taken in one by one after the backlog, about a quarter of a year, and how many of them between two starts.
SINGLE_DELIVERIES = 12
DELIVERIES_PER_START = 6


def _stand_in_csv(raw: DataFrame, folder: str) -> str:
    """Write the 16 data columns as one CSV file per delivery; returns a glob over the files."""
    write_csv(raw.select(*RAW_DATA_COLUMNS, "source_file").repartition("source_file"), folder,
              partition_by="source_file", options=CSV_OPTIONS)
    return f"{folder}/*/*.csv"


def land_campaign_file_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land the deliveries' CSV files as Parquet in the raw zone behind a catalog table."""
    folder = run_dir(spark, "land_campaign_file")
    source = _stand_in_csv(tables.campaign_raw(spark, base_dir), f"{folder}/deliveries")
    return D.land_campaign_csv(spark, source, "campaigns.csv", TableStore(spark, warehouse_dir(spark)), "campaign_landing")


LAND_CAMPAIGN_FILE_SQL = f"SELECT {DATA} FROM campaign_raw"


def refresh_external_table_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land every delivery under one catalog table, one after another, with a refresh after each.

    The deliveries are first laid out as they arrive, in a folder each.  After each landing
    the table must show all rows of the delivery, and after the last one the rows of all.
    """
    folder = run_dir(spark, "refresh_external_table")
    incoming = by_delivery(spark, base_dir, f"{folder}/incoming")
    table = f"campaign_deliveries_{uuid.uuid4().hex[:8]}"
    D.create_delivery_table(spark, table, f"{folder}/table")
    arrivals = (incoming.groupBy(D.DELIVERY).agg(F.min("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("n"))
                .orderBy("landed_at", D.DELIVERY).collect())
    for arrival in arrivals:
        name = arrival[D.DELIVERY]
        visible = D.land_delivery(spark, incoming.filter(F.col(D.DELIVERY) == name), name, table, f"{folder}/table")
        if visible != arrival["n"]:
            raise RuntimeError(f"table shows {visible} of {arrival['n']} rows of {name}")
    landed, shown = sum(a["n"] for a in arrivals), spark.table(table).count()
    if shown != landed:
        raise RuntimeError(f"table shows {shown} rows after landing {landed}")
    return (spark.table(table).groupBy("source_file")
            .agg(F.count(F.lit(1)).cast("bigint").alias("rows")))


REFRESH_EXTERNAL_TABLE_SQL = """
SELECT source_file, CAST(count(*) AS BIGINT) AS rows FROM campaign_raw GROUP BY source_file"""


def by_delivery(spark: SparkSession, base_dir: str, folder: str) -> DataFrame:
    """The landed rows laid out as they arrive, in a folder for each delivery."""
    raw = tables.campaign_raw(spark, base_dir)
    write_partitioned(raw, folder, D.DELIVERY, "Campaign_ID")
    return spark.read.schema(raw.schema).parquet(folder)


def _taken_in(spark: SparkSession, base_dir: str, table: type[D.DeliveredTable], name: str) -> DataFrame:
    """The stored table after all deliveries: the backlog in one run, then each in a run of its own, over several starts."""
    folder, raw = run_dir(spark, name), tables.campaign_raw(spark, base_dir)
    buckets = 1 + raw.count() // ROWS_PER_BUCKET
    table(spark, folder, buckets).load_backlog(raw, SINGLE_DELIVERIES)
    while table(spark, folder, buckets).run(raw, DELIVERIES_PER_START):
        pass
    stored = table(spark, folder, buckets)
    stored.merge()
    return stored.result()


def incremental_clean_by_delivery_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean deliveries over several runs, each resuming after the last applied delivery."""
    return _taken_in(spark, base_dir, D.IncrementalCleaner, "incremental_clean_by_delivery")


INCREMENTAL_CLEAN_BY_DELIVERY_SQL = f"WITH {CLEAN_CTE} SELECT * FROM clean"


def campaign_upsert_latest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge deliveries run by run into a current table of each campaign's latest record."""
    return _taken_in(spark, base_dir, D.CurrentTable, "campaign_upsert_latest")


CAMPAIGN_UPSERT_LATEST_SQL = f"""
SELECT {DATA}, source_file, landed_at FROM campaign_raw
QUALIFY row_number() OVER (PARTITION BY Campaign_ID ORDER BY landed_at DESC) = 1"""


def campaign_history_versions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of each campaign with its validity span, extended run by run."""
    return _taken_in(spark, base_dir, D.History, "campaign_history_versions")


_REST = ", ".join(RAW_DATA_COLUMNS[1:])
CAMPAIGN_HISTORY_VERSIONS_SQL = f"""
WITH o AS (
  SELECT *, row({_REST}) AS rec,
         lag(row({_REST})) OVER (PARTITION BY Campaign_ID ORDER BY landed_at, row({_REST})) AS prev
  FROM campaign_raw),
k AS (SELECT * FROM o WHERE prev IS NULL OR rec IS DISTINCT FROM prev)
SELECT Campaign_ID,
       CAST(row_number() OVER (PARTITION BY Campaign_ID ORDER BY landed_at, rec) AS INTEGER) AS version,
       {_REST}, landed_at AS valid_from,
       lead(landed_at) OVER (PARTITION BY Campaign_ID ORDER BY landed_at, rec) AS valid_to,
       lead(landed_at) OVER (PARTITION BY Campaign_ID ORDER BY landed_at, rec) IS NULL AS is_current
FROM k"""


# The delivery that is taken back.
WITHDRAWN = "campaigns_20240304.csv"


def withdraw_delivery_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the warehouse with all deliveries, take a faulty one back out and return the clean table that is left."""
    stored = DeliveredWarehouse(spark, run_dir(spark, "withdraw_delivery"))
    stored.load(tables.campaign_raw(spark, base_dir))
    stored.withdraw(WITHDRAWN)
    return stored.clean.read()


WITHDRAW_DELIVERY_SQL = f"""
WITH {CLEAN_CTE.replace("FROM campaign_raw", f"FROM (SELECT * FROM campaign_raw WHERE source_file <> '{WITHDRAWN}') AS r")}
SELECT * FROM clean"""


def batch_entry_monthly_channel_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The weekly batch run end to end; returns its stored monthly channel report."""
    tables_out = plan.run_batch(spark, tables.campaign_raw(spark, base_dir),
                                warehouse_dir(spark))
    report = tables_out["monthly_by_channel"]
    return report.orderBy(*[F.col(c).asc_nulls_last() for c in ["month_date", "channel_type"]])


def preview_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first twenty clean rows in a stable order, with positions; the schema is stored too."""
    cleaned = clean(spark, base_dir)
    folder = run_dir(spark, "preview")
    spark.createDataFrame(cleaned.dtypes, "column_name string, data_type string").coalesce(1) \
        .write.json(f"{folder}/schema")
    order = [F.col(c).asc_nulls_last() for c in CLEAN_COLUMNS]
    top = cleaned.orderBy(*order).limit(20)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("position"), *CLEAN_COLUMNS)


PREVIEW_SQL = f"""WITH {CLEAN_CTE}
SELECT CAST(row_number() OVER (ORDER BY {', '.join(c + ' NULLS LAST' for c in CLEAN_COLUMNS)}) AS INTEGER)
       AS position, *
FROM clean ORDER BY {', '.join(c + ' NULLS LAST' for c in CLEAN_COLUMNS)} LIMIT 20"""


def csv_sink_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the clean campaigns as CSV with a header and read them back with the clean schema."""
    folder = f"{run_dir(spark, 'csv_sink')}/clean_csv"
    if not write_csv(clean(spark, base_dir), folder):
        return spark.createDataFrame([], CLEAN_SCHEMA)
    return read_csv(spark, folder, CLEAN_SCHEMA)


CSV_SINK_SQL = f"WITH {CLEAN_CTE} SELECT * FROM clean"

