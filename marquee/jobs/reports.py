"""Delivery audits and analytical reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.functions.codebooks import CODE_BOOKS
from marquee.jobs.sqlparts import (
    CLEAN_CTE, MONTH, WITH_FACT, WITH_WIDE_MONTHLY, WITH_WIDE_OUTCOME, clean_select, sql_date, sql_encode, sql_label,
)
from marquee.jobs.warehouse import clean, fact, wide_monthly_view, wide_outcome_view
from marquee.operators import analytics, deliveries, models
from marquee.operators.cleaning import LABEL_COLUMNS
from marquee.schema import RAW_DATA_COLUMNS
from marquee.sources import tables

DATA = ", ".join(RAW_DATA_COLUMNS)


# --- delivery audits --------------------------------------------------------------

def duplicate_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per delivered file: repeats inside it and rows already delivered earlier."""
    return deliveries.duplicate_report(tables.campaign_raw(spark, base_dir))


DUPLICATE_REPORT_SQL = f"""
WITH r AS (SELECT source_file, count(*) AS rows, min(landed_at) AS file_landed
           FROM campaign_raw GROUP BY source_file),
d AS (SELECT DISTINCT source_file, {DATA} FROM campaign_raw),
f AS (SELECT d.source_file, r.file_landed,
             min(r.file_landed) OVER (PARTITION BY {', '.join('d.' + c for c in RAW_DATA_COLUMNS)}) AS first_landed
      FROM d JOIN r ON d.source_file = r.source_file),
pf AS (SELECT source_file, count(*) AS distinct_rows,
              count(*) FILTER (WHERE first_landed < file_landed) AS seen_before
       FROM f GROUP BY source_file)
SELECT r.source_file, CAST(rows AS BIGINT) AS rows, CAST(distinct_rows AS BIGINT) AS distinct_rows,
       CAST(rows - distinct_rows AS BIGINT) AS repeats_in_file, CAST(seen_before AS BIGINT) AS seen_before
FROM r JOIN pf ON r.source_file = pf.source_file"""


def id_conflicts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Campaign ids delivered with more than one distinct record."""
    return deliveries.id_conflicts(tables.campaign_raw(spark, base_dir))


ID_CONFLICTS_SQL = f"""
SELECT Campaign_ID, CAST(count(DISTINCT row({DATA})) AS BIGINT) AS versions,
       CAST(count(*) AS BIGINT) AS rows, min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM campaign_raw GROUP BY Campaign_ID HAVING count(DISTINCT row({DATA})) >= 2"""


def late_delivery_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per delivered file: rows dated more than a week before the delivery day."""
    return deliveries.late_delivery_report(tables.campaign_raw(spark, base_dir))


_LAG = f"date_diff('day', {sql_date('Date')}, CAST(timezone('UTC', landed_at) AS DATE))"
LATE_DELIVERY_REPORT_SQL = f"""
SELECT source_file, CAST(count(*) AS BIGINT) AS rows,
       CAST(count({sql_date('Date')}) AS BIGINT) AS dated_rows,
       CAST(count(*) FILTER (WHERE {_LAG} > 7) AS BIGINT) AS late_rows,
       CAST(max({_LAG}) AS INTEGER) AS max_lag_days
FROM campaign_raw GROUP BY source_file"""


def label_variants_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw spellings of the seven label columns with their clean form and row counts."""
    return deliveries.label_variants(tables.campaign_raw(spark, base_dir))


LABEL_VARIANTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS raw_label, {sql_label(c)} AS clean_label, "
    f"CAST(count(*) AS BIGINT) AS rows FROM campaign_raw WHERE {c} IS NOT NULL GROUP BY {c}"
    for c in LABEL_COLUMNS)


def unknown_labels_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean labels outside their code book, per column, with row counts."""
    return deliveries.unknown_labels(clean(spark, base_dir))


UNKNOWN_LABELS_SQL = f"WITH {CLEAN_CTE} " + " UNION ALL ".join(
    f"SELECT '{b.clean_column}' AS column_name, {b.clean_column} AS label, CAST(count(*) AS BIGINT) AS rows "
    f"FROM clean WHERE {b.clean_column} IS NOT NULL AND {sql_encode(b, b.clean_column)} IS NULL "
    f"GROUP BY {b.clean_column}"
    for b in CODE_BOOKS.values())


def month_completeness_by_delivery_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each month's rows, clicks and campaigns grew as deliveries arrived, to tell when a month is final."""
    return deliveries.month_completeness(tables.campaign_raw(spark, base_dir))


_DELIVERY_DAY = "CAST(timezone('UTC', landed_at) AS DATE)"
MONTH_COMPLETENESS_BY_DELIVERY_SQL = f"""
WITH a AS (SELECT * EXCLUDE (day), min(day) AS day FROM ({clean_select('campaign_raw', f', {_DELIVERY_DAY} AS day')}) GROUP BY ALL),
m AS (SELECT {MONTH} AS month_date, day, campaign_id, clicks FROM a),
d AS (SELECT month_date, day, count(*) AS new_rows, sum(clicks) AS new_clicks FROM m GROUP BY ALL),
t AS (SELECT month_date, sum(clicks) AS all_clicks FROM m GROUP BY ALL)
SELECT d.month_date, d.day AS delivery_day, new_rows, CAST(new_clicks AS BIGINT) AS new_clicks,
       count(*) AS rows_so_far, CAST(sum(m.clicks) AS BIGINT) AS clicks_so_far,
       count(DISTINCT m.campaign_id) AS campaigns_so_far,
       CASE WHEN all_clicks <> 0 THEN sum(m.clicks) / all_clicks END AS clicks_share
FROM d JOIN m ON m.month_date IS NOT DISTINCT FROM d.month_date AND m.day <= d.day
JOIN t ON t.month_date IS NOT DISTINCT FROM d.month_date
GROUP BY d.month_date, d.day, new_rows, new_clicks, all_clicks"""


def delivery_drift_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each delivery day's mix of labels departs from everything delivered before."""
    return deliveries.delivery_drift(tables.campaign_raw(spark, base_dir))


_LABELS = " UNION ALL ".join(f"SELECT {_DELIVERY_DAY} AS day, '{c}' AS column_name, {sql_label(c)} AS label FROM campaign_raw"
                             for c in LABEL_COLUMNS)
DELIVERY_DRIFT_SQL = f"""
WITH u AS ({_LABELS}),
c AS (SELECT day, column_name, label, count(*) AS n FROM u GROUP BY ALL),
d AS (SELECT day, column_name, sum(n) AS rows FROM c GROUP BY ALL),
-- every label seen up to a day, with its rows on that day and before it
s AS (SELECT d.day, d.column_name, d.rows, c.label, coalesce(sum(c.n) FILTER (WHERE c.day = d.day), 0) AS now,
             coalesce(sum(c.n) FILTER (WHERE c.day < d.day), 0) AS earlier
      FROM d JOIN c ON c.column_name = d.column_name AND c.day <= d.day GROUP BY ALL),
t AS (SELECT *, sum(earlier) OVER (PARTITION BY day, column_name) AS rows_before FROM s)
SELECT day AS delivery_day, column_name, CAST(rows AS BIGINT) AS rows,
       count(*) FILTER (WHERE earlier = 0) AS new_labels,
       CASE WHEN rows_before > 0 THEN sum(abs(now / rows - earlier / rows_before)) / 2 END AS drift
FROM t GROUP BY day, column_name, rows, rows_before"""


# --- analytics ---------------------------------------------------------------------

def campaign_kpis_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Click-through rate and cost per click for every fact row."""
    return analytics.campaign_kpis(fact(spark, base_dir))


CAMPAIGN_KPIS_SQL = f"""{WITH_FACT}
SELECT campaign_id, channel_id, date,
       CASE WHEN impressions <> 0 THEN CAST(clicks AS DOUBLE) / impressions END AS ctr,
       CASE WHEN clicks <> 0 AND acquisition_cost IS NOT NULL
            THEN CAST(acquisition_cost AS DOUBLE) / clicks END AS cost_per_click
FROM fact"""


def channel_segment_cube_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, clicks and impressions for all groupings of channel and segment."""
    return analytics.channel_segment_cube(wide_outcome_view(spark, base_dir))


CHANNEL_SEGMENT_CUBE_SQL = f"""{WITH_WIDE_OUTCOME}
SELECT CAST(grouping_id(channel_type, customer_segment_type) AS INTEGER) AS grouping_level,
       channel_type, customer_segment_type, CAST(count(*) AS BIGINT) AS rows,
       CAST(sum(clicks) AS BIGINT) AS total_clicks, CAST(sum(impressions) AS BIGINT) AS total_impressions
FROM wide_outcome GROUP BY CUBE (channel_type, customer_segment_type)"""


def top_campaigns_by_roi_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three highest-ROI rows of each channel in each month."""
    return analytics.top_campaigns_by_roi(wide_monthly_view(spark, base_dir))


TOP_CAMPAIGNS_BY_ROI_SQL = f"""{WITH_WIDE_MONTHLY}
SELECT month_date, channel_type, CAST(rank AS INTEGER) AS rank, campaign_id, roi FROM (
  SELECT {MONTH} AS month_date, channel_type, campaign_id, roi,
         row_number() OVER (PARTITION BY {MONTH}, channel_type
                            ORDER BY roi DESC NULLS LAST, campaign_id ASC NULLS LAST) AS rank
  FROM wide_monthly) AS t
WHERE rank <= 3"""


def roi_percentiles_by_channel_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact median and 90th percentile of ROI per channel."""
    return analytics.roi_percentiles_by_channel(wide_monthly_view(spark, base_dir))


ROI_PERCENTILES_BY_CHANNEL_SQL = f"""{WITH_WIDE_MONTHLY}
SELECT channel_type, CAST(count(*) AS BIGINT) AS rows, quantile_cont(roi, 0.5) AS median_roi,
       quantile_cont(roi, 0.9) AS p90_roi
FROM wide_monthly GROUP BY channel_type"""


def running_clicks_by_company_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly and cumulative clicks per company."""
    return analytics.running_clicks_by_company(wide_monthly_view(spark, base_dir))


RUNNING_CLICKS_BY_COMPANY_SQL = f"""{WITH_WIDE_MONTHLY},
m AS (SELECT company_name, {MONTH} AS month_date, CAST(sum(clicks) AS BIGINT) AS monthly_clicks
      FROM wide_monthly WHERE date IS NOT NULL GROUP BY ALL)
SELECT company_name, month_date, monthly_clicks,
       CAST(sum(monthly_clicks) OVER (PARTITION BY company_name ORDER BY month_date) AS BIGINT)
         AS cumulative_clicks
FROM m"""


def channel_month_over_month_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly clicks per channel against the previous calendar month."""
    return analytics.channel_month_over_month(wide_monthly_view(spark, base_dir))


CHANNEL_MONTH_OVER_MONTH_SQL = f"""{WITH_WIDE_MONTHLY},
m AS (SELECT channel_type, {MONTH} AS month_date, CAST(sum(clicks) AS BIGINT) AS total_clicks
      FROM wide_monthly WHERE date IS NOT NULL GROUP BY ALL)
SELECT a.channel_type, a.month_date, a.total_clicks, b.total_clicks AS prev_month_clicks,
       CASE WHEN b.total_clicks <> 0 THEN CAST(a.total_clicks AS DOUBLE) / b.total_clicks - 1 END AS growth
FROM m a LEFT JOIN m b ON a.channel_type IS NOT DISTINCT FROM b.channel_type
                       AND b.month_date = CAST(a.month_date - INTERVAL 1 MONTH AS DATE)"""


def conversion_anomalies_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fact rows over three standard deviations from their channel-month mean conversion."""
    return analytics.conversion_anomalies(fact(spark, base_dir))


CONVERSION_ANOMALIES_SQL = f"""{WITH_FACT},
r AS (SELECT *, {MONTH} AS month_date FROM fact WHERE date IS NOT NULL),
s AS (SELECT channel_id, month_date, avg(conversion_rate) AS group_mean,
             stddev_pop(conversion_rate) AS group_stddev FROM r GROUP BY ALL)
SELECT r.campaign_id, r.channel_id, r.month_date, r.conversion_rate, s.group_mean, s.group_stddev,
       (r.conversion_rate - s.group_mean) / s.group_stddev AS z_score
FROM r JOIN s ON r.channel_id IS NOT DISTINCT FROM s.channel_id AND r.month_date = s.month_date
WHERE s.group_stddev > 0 AND abs(r.conversion_rate - s.group_mean) > 3 * s.group_stddev"""


def location_concentration_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, share and rank of every clean location."""
    return analytics.location_concentration(clean(spark, base_dir))


LOCATION_CONCENTRATION_SQL = f"""WITH {CLEAN_CTE},
l AS (SELECT location, count(*) AS rows FROM clean WHERE location IS NOT NULL GROUP BY location)
SELECT location, CAST(rows AS BIGINT) AS rows, rows / (SELECT count(*) FROM clean) AS share,
       CAST(rank() OVER (ORDER BY rows DESC) AS INTEGER) AS rank
FROM l"""


def audience_gender_age_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reach and conversion per gender and age group of the target audience."""
    return analytics.audience_gender_age_summary(clean(spark, base_dir))


AUDIENCE_GENDER_AGE_SUMMARY_SQL = f"""WITH {CLEAN_CTE}
SELECT gender, age_group, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT campaign_id) AS BIGINT) AS campaigns,
       CAST(sum(clicks) AS BIGINT) AS total_clicks, avg(conversion_rate) AS avg_conversion_rate
FROM clean GROUP BY gender, age_group"""


def campaign_roi_drivers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each campaign type, company, audience, channel, language and segment adds to ROI, the others staying equal."""
    return models.label_effects(wide_outcome_view(spark, base_dir), "roi", models.DRIVERS).withColumnRenamed("mean", "mean_roi")
