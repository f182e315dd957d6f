"""Topic and stream queries over ``campaign_messages`` (and ``campaign_raw`` where both are read)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.parsing import widen_float
from marquee.jobs.sqlparts import clean_select
from marquee.operators import cleaning, marts, star
from marquee.schema import RAW_DATA_COLUMNS, WIRE_VALUE_SCHEMA
from marquee.session import run_dir
from marquee.sources import tables
from marquee.sources.csv import read_csv
from marquee.streaming import queries as Q
from marquee.streaming import topic as TP

VALUE_FIELDS = ", ".join(f"value.{c} AS {c}" for c in RAW_DATA_COLUMNS)


def _stream(spark: SparkSession, base_dir: str) -> DataFrame:
    return TP.stream_table(spark, base_dir, tables.CAMPAIGN_MESSAGES)


# --- topic ----------------------------------------------------------------------------

def stream_publish_records_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish sendable raw rows to a 10-partition topic; return the sent records with partitions.

    Rows with a NULL field are not sent; their count is stored next to the topic.
    """
    folder = run_dir(spark, "stream_publish_records")
    records, rejected = TP.to_records(tables.campaign_raw(spark, base_dir))
    TP.publish(spark, records, f"{folder}/topic")
    rejected.select(F.count(F.lit(1)).alias("rejected_rows")).write.json(f"{folder}/rejected")
    return TP.read_topic(spark, f"{folder}/topic").select("value.*", "partition")


def record_roundtrip_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every message encoded as Avro under the wire schemas and decoded again."""
    folder = run_dir(spark, "record_roundtrip")
    return TP.record_roundtrip(spark, tables.campaign_messages(spark, base_dir), folder)


RECORD_ROUNDTRIP_SQL = f"""
SELECT partition, "offset", key.Campaign_ID AS key_Campaign_ID, {VALUE_FIELDS} FROM campaign_messages"""


def delivery_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic partition: messages, offset span and distinct keys."""
    return (tables.campaign_messages(spark, base_dir).groupBy("partition")
            .agg(F.count(F.lit(1)).cast("bigint").alias("records"),
                 F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
                 F.count_distinct("key.Campaign_ID").cast("bigint").alias("distinct_keys")))


DELIVERY_REPORT_SQL = """
SELECT partition, CAST(count(*) AS BIGINT) AS records, min("offset") AS first_offset,
       max("offset") AS last_offset, CAST(count(DISTINCT key.Campaign_ID) AS BIGINT) AS distinct_keys
FROM campaign_messages GROUP BY partition"""


# --- stream queries -----------------------------------------------------------------------

def stream_ingest_to_raw_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drain the topic into CSV in the raw zone twice (the second drain finds nothing new)."""
    folder = run_dir(spark, "stream_ingest_to_raw")
    for _ in range(2):
        Q.drain_to_csv(_stream(spark, base_dir), f"{folder}/raw", f"{folder}/checkpoint")
    return read_csv(spark, f"{folder}/raw", WIRE_VALUE_SCHEMA_NULLABLE)


WIRE_VALUE_SCHEMA_NULLABLE = T.StructType([T.StructField(f.name, f.dataType, True)
                                           for f in WIRE_VALUE_SCHEMA.fields])
STREAM_INGEST_TO_RAW_SQL = f"SELECT {VALUE_FIELDS} FROM campaign_messages"


def stream_windowed_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly messages and clicks per channel by producer time."""
    folder = run_dir(spark, "stream_windowed_counts")
    return Q.windowed_counts(_stream(spark, base_dir), f"{folder}/result", f"{folder}/checkpoint", spark)


STREAM_WINDOWED_COUNTS_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, timezone('UTC', "timestamp")) AS window_start,
       time_bucket(INTERVAL 1 HOUR, timezone('UTC', "timestamp")) + INTERVAL 1 HOUR AS window_end,
       trim(lower(value.Channel_Used), ' ') AS channel, CAST(count(*) AS BIGINT) AS messages,
       CAST(sum(value.Clicks) AS BIGINT) AS clicks
FROM campaign_messages GROUP BY ALL"""


def stream_late_records_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages over an hour behind the newest earlier message of their partition."""
    folder = run_dir(spark, "stream_late_records")
    return Q.late_records(_stream(spark, base_dir), f"{folder}/result", f"{folder}/checkpoint", spark)


STREAM_LATE_RECORDS_SQL = """
SELECT partition, "offset", Campaign_ID, "timestamp",
       CAST(floor(epoch(newest_before) - epoch("timestamp")) AS BIGINT) AS lag_seconds
FROM (SELECT partition, "offset", key.Campaign_ID AS Campaign_ID, "timestamp",
             max("timestamp") OVER (PARTITION BY partition ORDER BY "offset"
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
      FROM campaign_messages) AS t
WHERE epoch(newest_before) - epoch("timestamp") > 3600"""


def stream_dedup_retries_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Producer retries and repeated deliveries collapsed into one record each."""
    folder = run_dir(spark, "stream_dedup_retries")
    return Q.dedup_retries(_stream(spark, base_dir), f"{folder}/result", f"{folder}/checkpoint", spark)


STREAM_DEDUP_RETRIES_SQL = f"""
SELECT {', '.join(RAW_DATA_COLUMNS)}, partition, first_offset, first_timestamp, messages FROM (
  SELECT {VALUE_FIELDS}, min(partition) AS partition, min("offset") AS first_offset,
         arg_min("timestamp", "offset") AS first_timestamp, CAST(count(*) AS BIGINT) AS messages
  FROM campaign_messages GROUP BY key.Campaign_ID, value) AS t"""


def stream_latest_per_campaign_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per campaign id, the record of its message with the greatest offset."""
    folder = run_dir(spark, "stream_latest_per_campaign")
    return Q.latest_per_campaign(_stream(spark, base_dir), f"{folder}/result", f"{folder}/checkpoint", spark)


STREAM_LATEST_PER_CAMPAIGN_SQL = f"""
SELECT key.Campaign_ID AS Campaign_ID, {', '.join(f'value.{c} AS {c}' for c in RAW_DATA_COLUMNS[1:])},
       "offset", "timestamp"
FROM campaign_messages QUALIFY row_number() OVER (PARTITION BY key.Campaign_ID ORDER BY "offset" DESC) = 1"""


def stream_running_channel_totals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages, clicks and impressions per channel over the whole topic."""
    folder = run_dir(spark, "stream_running_channel_totals")
    return Q.running_channel_totals(_stream(spark, base_dir), f"{folder}/result", f"{folder}/checkpoint",
                                    spark)


STREAM_RUNNING_CHANNEL_TOTALS_SQL = """
SELECT trim(lower(value.Channel_Used), ' ') AS channel, CAST(count(*) AS BIGINT) AS messages,
       CAST(sum(value.Clicks) AS BIGINT) AS clicks, CAST(sum(value.Impressions) AS BIGINT) AS impressions
FROM campaign_messages GROUP BY ALL"""


def stream_session_activity_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bursts of messages per campaign, split by thirty-minute gaps."""
    folder = run_dir(spark, "stream_session_activity")
    return Q.session_activity(_stream(spark, base_dir), f"{folder}/result", f"{folder}/checkpoint", spark)


STREAM_SESSION_ACTIVITY_SQL = """
WITH m AS (SELECT key.Campaign_ID AS Campaign_ID, "timestamp" AS ts FROM campaign_messages),
g AS (SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY Campaign_ID ORDER BY ts) IS NULL
                       OR ts - lag(ts) OVER (PARTITION BY Campaign_ID ORDER BY ts) > INTERVAL 30 MINUTE
                     THEN 1 ELSE 0 END AS starts FROM m),
s AS (SELECT *, sum(starts) OVER (PARTITION BY Campaign_ID ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT Campaign_ID, min(ts) AS session_start, max(ts) + INTERVAL 30 MINUTE AS session_end,
       CAST(count(*) AS BIGINT) AS messages
FROM s GROUP BY Campaign_ID, sid"""


def stream_watermark_drops_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages a one-hour watermark drops in a live hourly count, per window."""
    return Q.watermark_drops(tables.campaign_messages(spark, base_dir))


STREAM_WATERMARK_DROPS_SQL = """
SELECT hour AS window_start, hour + INTERVAL 1 HOUR AS window_end, CAST(count(*) AS BIGINT) AS messages,
       CAST(count(*) FILTER (hour + INTERVAL 2 HOUR <= newest_before) AS BIGINT) AS dropped
FROM (SELECT time_bucket(INTERVAL 1 HOUR, timezone('UTC', "timestamp")) AS hour,
             timezone('UTC', max("timestamp") OVER (PARTITION BY partition ORDER BY "offset"
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS newest_before
      FROM campaign_messages) AS t
GROUP BY hour"""


def stream_correction_alerts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts for campaigns that arrive with other values than their previous message carried."""
    folder = run_dir(spark, "stream_correction_alerts")
    return Q.correction_alerts(_stream(spark, base_dir), f"{folder}/result", f"{folder}/checkpoint", spark)


_CHANGED = ", ".join(f"CASE WHEN value.{c} IS DISTINCT FROM old.value.{c} THEN '{c}' END" for c in RAW_DATA_COLUMNS)
STREAM_CORRECTION_ALERTS_SQL = f"""
SELECT partition, "offset", "timestamp", Campaign_ID, old."offset" AS previous_offset, changed_fields,
       old.value.Clicks AS clicks_before, value.Clicks AS clicks_after,
       old.value.Impressions AS impressions_before, value.Impressions AS impressions_after,
       old.value.ROI AS roi_before, value.ROI AS roi_after
FROM (SELECT *, [x for x in [{_CHANGED}] if x IS NOT NULL] AS changed_fields
      FROM (SELECT *, key.Campaign_ID AS Campaign_ID, lag({{'value': value, 'offset': "offset"}}) OVER (
                PARTITION BY partition, key.Campaign_ID ORDER BY "offset") AS old FROM campaign_messages) AS m
      WHERE old IS NOT NULL) AS c
WHERE len(changed_fields) > 0"""


def stream_quarantine_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages that break a validation rule, with the first rule broken."""
    folder = run_dir(spark, "stream_quarantine")
    Q.quarantine_stream(_stream(spark, base_dir), f"{folder}/quarantine", f"{folder}/landing",
                        f"{folder}/checkpoint")
    return spark.read.schema("partition int, offset bigint, Campaign_ID bigint, reason string").parquet(
        f"{folder}/quarantine")


def _widen(c: str) -> str:
    return f"CAST(CAST(value.{c} AS VARCHAR) AS DOUBLE)"


_WIDENED = ", ".join(_widen(c) + f" AS {c}" if c in ("Conversion_Rate", "ROI") else f"value.{c} AS {c}"
                     for c in RAW_DATA_COLUMNS)


def _stream_quarantine_sql() -> str:
    from marquee.jobs.sqlparts import VALID_METRICS, sql_cost, sql_date, sql_duration
    return f"""
SELECT partition, "offset", key_id AS Campaign_ID, reason FROM (
  SELECT partition, "offset", key_id, CASE
    WHEN NOT ({VALID_METRICS}) THEN 'metric'
    WHEN Acquisition_Cost IS NOT NULL AND {sql_cost('Acquisition_Cost')} IS NULL THEN 'cost'
    WHEN Date IS NOT NULL AND ({sql_date('Date')}) IS NULL THEN 'date'
    WHEN Duration IS NOT NULL AND ({sql_duration('Duration')}) IS NULL THEN 'duration'
  END AS reason
  FROM (SELECT partition, "offset", key.Campaign_ID AS key_id, {_WIDENED} FROM campaign_messages) AS v
) AS t WHERE reason IS NOT NULL"""


STREAM_QUARANTINE_SQL = _stream_quarantine_sql()


def stream_monthly_channel_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The monthly channel report over streamed records, landed first, then cleaned as batch rows."""
    folder = run_dir(spark, "stream_monthly_channel")
    Q.drain_to_csv(_stream(spark, base_dir), f"{folder}/raw", f"{folder}/checkpoint")
    landed = read_csv(spark, f"{folder}/raw", WIRE_VALUE_SCHEMA_NULLABLE)
    records = landed.select(*[widen_float(F.col(c)).alias(c) if c in ("Conversion_Rate", "ROI")
                              else F.col(c) for c in RAW_DATA_COLUMNS])
    return marts.monthly_by_channel(star.wide_monthly(star.fact_marketing(cleaning.clean_campaigns(records))))


def _messages_as_raw() -> str:
    return f"(SELECT {_WIDENED} FROM campaign_messages)"


def _stream_monthly_channel_sql() -> str:
    from marquee.jobs import marts as mart_jobs
    sql = mart_jobs.MONTHLY_BY_CHANNEL_SQL
    return sql.replace(f"FROM campaign_raw\nWHERE", f"FROM {_messages_as_raw()} AS m\nWHERE", 1)


STREAM_MONTHLY_CHANNEL_SQL = _stream_monthly_channel_sql()


def stream_batch_reconcile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per campaign id, batch rows against streamed messages where the counts differ."""
    raw = tables.campaign_raw(spark, base_dir)
    complete = F.lit(True)
    for c in RAW_DATA_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    batch = (raw.filter((F.col("landed_at") >= F.lit("2024-01-01 00:00:00").cast("timestamp")) & complete)
             .groupBy("Campaign_ID").agg(F.count(F.lit(1)).alias("batch_rows")))
    stream = (tables.campaign_messages(spark, base_dir)
              .groupBy(F.col("key.Campaign_ID").alias("Campaign_ID"))
              .agg(F.count(F.lit(1)).alias("stream_rows")))
    joined = batch.join(stream, "Campaign_ID", "full_outer")
    b = F.coalesce(F.col("batch_rows"), F.lit(0)).cast("bigint")
    s = F.coalesce(F.col("stream_rows"), F.lit(0)).cast("bigint")
    return (joined.select("Campaign_ID", b.alias("batch_rows"), s.alias("stream_rows"),
                          (s - b).alias("difference"))
            .filter(F.col("difference") != 0))


STREAM_BATCH_RECONCILE_SQL = f"""
WITH b AS (SELECT Campaign_ID, count(*) AS n FROM campaign_raw
           WHERE landed_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
             AND {' AND '.join(f'{c} IS NOT NULL' for c in RAW_DATA_COLUMNS)} GROUP BY Campaign_ID),
s AS (SELECT key.Campaign_ID AS Campaign_ID, count(*) AS n FROM campaign_messages GROUP BY 1)
SELECT coalesce(b.Campaign_ID, s.Campaign_ID) AS Campaign_ID, CAST(coalesce(b.n, 0) AS BIGINT) AS batch_rows,
       CAST(coalesce(s.n, 0) AS BIGINT) AS stream_rows,
       CAST(coalesce(s.n, 0) - coalesce(b.n, 0) AS BIGINT) AS difference
FROM b FULL OUTER JOIN s ON b.Campaign_ID = s.Campaign_ID
WHERE coalesce(b.n, 0) <> coalesce(s.n, 0)"""


def lambda_campaign_view_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """One clean campaign view over the batch landing and the stream landing."""
    batch = tables.campaign_raw(spark, base_dir).select(*RAW_DATA_COLUMNS)
    stream = tables.campaign_messages(spark, base_dir).select(*TP.widened_value())
    return cleaning.clean_campaigns(batch.unionByName(stream))


LAMBDA_CAMPAIGN_VIEW_SQL = (
    f"SELECT DISTINCT * FROM ("
    f"{clean_select(f'(SELECT {chr(44).join(RAW_DATA_COLUMNS)} FROM campaign_raw UNION ALL SELECT * FROM {_messages_as_raw()}) AS u')}"
    f") AS c")

