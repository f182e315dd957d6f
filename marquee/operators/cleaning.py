"""Cleaning of raw campaign rows: parse, profile, validate, normalise, deduplicate.

Order matters: the NULL profile sees the NULLs that parsing creates, the
metric filter runs on raw rates before percent rates are rescaled, and the
final deduplication compares fully normalised rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions import parsing as P
from marquee.schema import CLEAN_COLUMNS

# Raw columns whose values must be present, not NaN and >= 0 for a row to be kept.
METRIC_COLUMNS = ["Conversion_Rate", "ROI", "Clicks", "Impressions", "Engagement_Score"]

# Raw text columns that are lower-cased and stripped.
LABEL_COLUMNS = ["Company", "Campaign_Type", "Target_Audience", "Channel_Used",
                 "Location", "Language", "Customer_Segment"]

# Validation rules in the order they are reported.
QUARANTINE_RULES = ["metric", "cost", "date", "duration"]


def parsed_columns(raw: DataFrame) -> list[Column]:
    """The 16 raw columns typed and renamed; only cost, date and duration are parsed."""
    c = raw
    return [
        c["Campaign_ID"].cast("bigint").alias("campaign_id"),
        c["Company"].alias("company"),
        c["Campaign_Type"].alias("campaign_type"),
        c["Target_Audience"].alias("target_audience"),
        P.parse_duration(c["Duration"]).alias("duration"),
        c["Channel_Used"].alias("channel_used"),
        c["Conversion_Rate"].cast("double").alias("conversion_rate"),
        P.parse_currency(c["Acquisition_Cost"]).alias("acquisition_cost"),
        c["ROI"].cast("double").alias("roi"),
        c["Location"].alias("location"),
        c["Language"].alias("language"),
        c["Clicks"].cast("bigint").alias("clicks"),
        c["Impressions"].cast("bigint").alias("impressions"),
        c["Engagement_Score"].cast("int").alias("engagement_score"),
        c["Customer_Segment"].alias("customer_segment"),
        P.parse_date(c["Date"]).alias("date"),
    ]


def parse_raw(raw: DataFrame) -> DataFrame:
    """Raw rows with cost, date and duration parsed and nothing filtered."""
    return raw.select(*parsed_columns(raw))


def null_profile(df: DataFrame) -> DataFrame:
    """One row holding the number of NULLs in each column.

    A single aggregate with one conditional count per column: every task
    reduces its rows to one partial row, so the shuffle is one row per task.
    NaN and empty strings are values, not NULLs.
    """
    return df.agg(*[F.count_if(F.col(name).isNull()).cast("bigint").alias(name)
                    for name in df.columns])


def valid_metrics(columns: list[str] = METRIC_COLUMNS) -> Column:
    """True when every listed column holds a non-NULL, non-NaN value >= 0."""
    condition = F.lit(True)
    for name in columns:
        condition = condition & P.is_valid_metric(F.col(name))
    return condition


def filter_non_negative(raw: DataFrame, columns: list[str] = METRIC_COLUMNS) -> DataFrame:
    """Keep rows whose metric columns are all present, not NaN and >= 0."""
    return raw.filter(valid_metrics(columns))


def clean_columns(raw: DataFrame) -> list[Column]:
    """The 18 clean columns as expressions over raw (already metric-filtered) rows."""
    audience = P.normalize_label(raw["Target_Audience"])
    return [
        raw["Campaign_ID"].cast("bigint").alias("campaign_id"),
        P.normalize_label(raw["Company"]).alias("company"),
        P.normalize_label(raw["Campaign_Type"]).alias("campaign_type"),
        audience.alias("target_audience"),
        P.parse_duration(raw["Duration"]).alias("duration"),
        P.normalize_label(raw["Channel_Used"]).alias("channel_used"),
        P.normalize_rate(raw["Conversion_Rate"].cast("double")).alias("conversion_rate"),
        P.parse_currency(raw["Acquisition_Cost"]).alias("acquisition_cost"),
        raw["ROI"].cast("double").alias("roi"),
        P.normalize_label(raw["Location"]).alias("location"),
        P.normalize_label(raw["Language"]).alias("language"),
        raw["Clicks"].cast("bigint").alias("clicks"),
        raw["Impressions"].cast("bigint").alias("impressions"),
        raw["Engagement_Score"].cast("int").alias("engagement_score"),
        P.normalize_label(raw["Customer_Segment"]).alias("customer_segment"),
        P.parse_date(raw["Date"]).alias("date"),
        P.extract_gender(audience).alias("gender"),
        P.extract_age_group(audience).alias("age_group"),
    ]


def clean_rows(raw: DataFrame, metric_columns: list[str] = METRIC_COLUMNS) -> DataFrame:
    """Filter and normalise raw rows without removing repeats.

    Row-local, so it can run on any slice of the data (a single delivery, a
    stream micro-batch) and be deduplicated later.
    """
    kept = filter_non_negative(raw, metric_columns)
    return kept.select(*clean_columns(kept))


def clean_campaigns(raw: DataFrame, metric_columns: list[str] = METRIC_COLUMNS) -> DataFrame:
    """The 18-column clean campaign table from rows holding the 16 raw columns.

    Filter, parse and normalise in one projection, then keep each fully
    equal row once.  The deduplication is one hash aggregate over all 18
    columns: map-side partial aggregation removes copies inside a task before
    the shuffle, and hashing on every column spreads a hot location or
    campaign over all reducers.  Campaign ids may still repeat.
    """
    return clean_rows(raw, metric_columns).dropDuplicates(CLEAN_COLUMNS)


def quarantine_reason(raw: DataFrame) -> Column:
    """The first validation rule a raw row breaks, NULL when it breaks none.

    Rules, in order: 'metric' (a metric NULL, NaN or negative), 'cost'
    (text present but not money), 'date' (text present but not a strict
    date), 'duration' (text present but not a day count).  They are the
    parse rules of the cleaning step.
    """
    cost, date, duration = raw["Acquisition_Cost"], raw["Date"], raw["Duration"]
    return (
        F.when(~valid_metrics(), F.lit("metric"))
        .when(cost.isNotNull() & P.parse_currency(cost).isNull(), F.lit("cost"))
        .when(date.isNotNull() & P.parse_date(date).isNull(), F.lit("date"))
        .when(duration.isNotNull() & P.parse_duration(duration).isNull(), F.lit("duration"))
    )


def split_quarantine(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into (valid rows, quarantined rows with a ``reason``).

    One expression decides both sides, so the two outputs partition the
    input exactly; cache or store the input when both sides are written.
    """
    tagged = raw.withColumn("reason", quarantine_reason(raw))
    valid = tagged.filter(F.col("reason").isNull()).drop("reason")
    bad = tagged.filter(F.col("reason").isNotNull())
    return valid, bad
