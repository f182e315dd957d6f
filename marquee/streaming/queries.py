"""Structured Streaming jobs over the campaign topic.

Every query is checkpointed, so a stop and a restart from the same
checkpoint neither loses nor repeats a message.  Results whose number of rows grows with the topic are merged
into a stored table batch by batch (``merge_stream``).  The table is their only memory, so the stream
keeps no state and no message comes too late.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.parsing import normalize_label
from marquee.operators.cleaning import quarantine_reason
from marquee.schema import RAW_DATA_COLUMNS, TOPIC_SCHEMA, WIRE_VALUE_SCHEMA
from marquee.sources.csv import stream_csv_writer


def bucket(column: str, buckets: int = 16) -> Column:
    """The part of a stored table that rows with this id belong to."""
    return F.pmod(F.hash(column), F.lit(buckets))


def merge_sessions(sessions: DataFrame, gap: str) -> DataFrame:
    """Sessions that touch become one; each ends ``gap`` after its last message.

    Two that start in the same ``gap`` of the clock always touch.  Joining these first leaves few rows to compare in
    order, even for a campaign with very many messages.
    """
    totals = [F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
              F.sum("messages").alias("messages")]
    near = sessions.groupBy("Campaign_ID", F.window("session_start", gap).alias("w")).agg(*totals).drop("w")
    order = Window.partitionBy("Campaign_ID").orderBy("session_start")
    open_until = F.max("session_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(F.col("session_start") <= F.col("open_until"), 0).otherwise(1)
    return (near.withColumn("open_until", open_until).withColumn("starts", starts)
            .withColumn("nth", F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .groupBy("Campaign_ID", "nth").agg(*totals).drop("nth"))


LATE_SCHEMA = "partition int, offset bigint, Campaign_ID bigint, timestamp timestamp, lag_seconds bigint"
BLOCK = 100_000  # offsets that one task compares in order


def with_newest_before(messages: DataFrame, newest: DataFrame | None = None) -> DataFrame:
    """Each message's place, key and time, and ``newest_before``: the newest timestamp before it in its topic partition.

    ``newest`` holds each partition's newest timestamp before these messages.  Each partition is cut into
    blocks of offsets: the newest timestamp before a block comes from the few rows that
    summarise the blocks, and only the messages inside a block are compared in order.
    """
    rows = messages.select("partition", "offset", F.col("key.Campaign_ID").alias("Campaign_ID"), "timestamp",
                           F.expr(f"offset div {BLOCK}").alias("block"))
    tops = rows.groupBy("partition", "block").agg(F.max("timestamp").alias("top"))
    if newest is not None:
        tops = tops.unionByName(newest.select("partition", F.lit(-1).cast("bigint").alias("block"), F.col("newest").alias("top")))
    blocks = Window.partitionBy("partition").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy("partition", "block").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    before = tops.select("partition", "block", F.max("top").over(blocks).alias("before"))
    return (rows.join(before, ["partition", "block"])
            .withColumn("newest_before", F.greatest("before", F.max("timestamp").over(inside))).drop("block", "before"))


def flag_late(messages: DataFrame, newest: DataFrame | None = None) -> DataFrame:
    """Messages over an hour behind the newest earlier message of their topic partition (``with_newest_before``)."""
    lag = F.unix_micros("newest_before") - F.unix_micros("timestamp")
    return (with_newest_before(messages, newest).withColumn("lag", lag).filter(F.col("lag") > 3_600_000_000)
            .select("partition", "offset", "Campaign_ID", "timestamp", F.expr("lag div 1000000").alias("lag_seconds")))


ALERT_SCHEMA = ("partition int, offset bigint, timestamp timestamp, Campaign_ID bigint, previous_offset bigint, "
                "changed_fields array<string>, clicks_before int, clicks_after int, impressions_before int, impressions_after int, "
                "roi_before float, roi_after float")
SEEN_SCHEMA = T.StructType([T.StructField("id", T.LongType()), *[TOPIC_SCHEMA[c] for c in ("partition", "offset", "timestamp", "value")]])


def corrections(messages: DataFrame, seen: DataFrame | None = None) -> DataFrame:
    """Messages with other values than the previous message of their campaign and topic partition, by offset.

    ``seen`` holds earlier messages to compare with (columns of ``SEEN_SCHEMA``).  Numbers compare by value and NaN equals NaN.
    """
    rows = messages.select(F.col("key.Campaign_ID").alias("id"), *SEEN_SCHEMA.names[1:], F.lit(True).alias("new"))
    if seen is not None:
        rows = rows.unionByName(seen.withColumn("new", F.lit(False)))
    order = Window.partitionBy("id", "partition").orderBy("offset")
    rows = rows.withColumn("before", F.lag(F.struct("value", "offset")).over(order))
    changed = F.filter(F.array(*[F.when(~F.col(f"value.{c}").eqNullSafe(F.col(f"before.value.{c}")), F.lit(c))
                                 for c in WIRE_VALUE_SCHEMA.fieldNames()]), lambda c: c.isNotNull())
    both = [F.col(f"{side}value.{c}").alias(f"{c.lower()}_{when}") for c in ("Clicks", "Impressions", "ROI")
            for side, when in (("before.", "before"), ("", "after"))]
    return (rows.filter(F.col("new") & F.col("before").isNotNull()).withColumn("changed_fields", changed).filter(F.size("changed_fields") > 0)
            .select("partition", "offset", "timestamp", F.col("id").alias("Campaign_ID"), F.col("before.offset").alias("previous_offset"),
                    "changed_fields", *both))


def watermark_drops(messages: DataFrame, delay: str = "1 hour") -> DataFrame:
    """Per hourly window, its messages and how many of them a live count with a ``delay`` watermark drops.

    The watermark trails the newest earlier message of the topic partition by ``delay``; a message is
    dropped if its window had ended by then.  It moves with every message, as in a
    count that keeps up with the topic; larger batches can only drop fewer.
    """
    hour = F.window("timestamp", "1 hour")
    closed = F.col("w.end") <= F.col("newest_before") - F.expr(f"INTERVAL {delay}")
    return (with_newest_before(messages).withColumn("w", hour)
            .groupBy(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"))
            .agg(F.count(F.lit(1)).alias("messages"), F.count_if(closed).alias("dropped")))
