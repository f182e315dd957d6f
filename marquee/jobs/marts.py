"""Mart queries: outcome counts and monthly rollups over the wide views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.jobs.sqlparts import CLEAN_CTE, MONTH, WITH_FACT, WITH_WIDE_MONTHLY, WITH_WIDE_OUTCOME
from marquee.jobs.warehouse import DIMENSION_SQL, wide_monthly_view, wide_outcome_view
from marquee.operators import marts
from marquee.operators.star import time_partitioned
from marquee.plans import warehouse as plan
from marquee.session import warehouse_dir
from marquee.sources import tables


def campaign_overview_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows with and without clicks by campaign type, company and audience."""
    return marts.campaign_overview(wide_outcome_view(spark, base_dir))


def audience_channel_performance_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows with and without impressions by channel and audience."""
    return marts.audience_channel_performance(wide_outcome_view(spark, base_dir))


def customer_segmentation_insights_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """High- and low-conversion rows by customer segment and language."""
    return marts.customer_segmentation_insights(wide_outcome_view(spark, base_dir))


def campaign_effectiveness_roi_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Positive- and non-positive-ROI rows by campaign type and company."""
    return marts.campaign_effectiveness_roi(wide_outcome_view(spark, base_dir))


def time_based_insights_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """High- and low-engagement rows per campaign id and date."""
    return marts.time_based_insights(time_partitioned(wide_outcome_view(spark, base_dir)))


def _threshold_sql(keys: list[str], high: tuple[str, str], low: tuple[str, str]) -> str:
    k = ", ".join(keys)
    return (f"SELECT {k}, "
            f"CAST(count(*) FILTER (WHERE {high[1]}) AS BIGINT) AS {high[0]}, "
            f"CAST(count(*) FILTER (WHERE {low[1]}) AS BIGINT) AS {low[0]} "
            f"FROM wide_outcome GROUP BY {k} ORDER BY {high[0]} DESC, {low[0]} DESC")


CAMPAIGN_OVERVIEW_VIEW = _threshold_sql(
    ["campaign_type_name", "company_name", "audience_type"],
    ("successful_campaigns", "clicks > 0"), ("unsuccessful_campaigns", "clicks = 0"))
AUDIENCE_CHANNEL_PERFORMANCE_VIEW = _threshold_sql(
    ["channel_type", "audience_type"],
    ("campaigns_with_impressions", "impressions > 0"), ("campaigns_without_impressions", "impressions = 0"))
CUSTOMER_SEGMENTATION_INSIGHTS_VIEW = _threshold_sql(
    ["customer_segment_type", "language_type"],
    ("high_conversion_campaigns", "conversion_rate > 0.05"),
    ("low_conversion_campaigns", "conversion_rate <= 0.05"))
CAMPAIGN_EFFECTIVENESS_ROI_VIEW = _threshold_sql(
    ["campaign_type_name", "company_name"],
    ("positive_roi_campaigns", "roi > 0"), ("negative_roi_campaigns", "roi <= 0"))
TIME_BASED_INSIGHTS_VIEW = _threshold_sql(
    ["campaign_id", "date"],
    ("high_engagement_campaigns", "engagement_score > 50"),
    ("low_engagement_campaigns", "engagement_score <= 50"))


def monthly_by_channel_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly distinct campaigns, mean rates and total reach per channel."""
    return marts.monthly_by_channel(wide_monthly_view(spark, base_dir))


def monthly_by_customer_segment_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly distinct campaigns, mean ROI and cost, and clicks per customer segment."""
    return marts.monthly_by_customer_segment(wide_monthly_view(spark, base_dir))


def monthly_by_target_audience_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly distinct campaigns, mean conversion and engagement, and clicks per audience."""
    return marts.monthly_by_target_audience(wide_monthly_view(spark, base_dir))


def monthly_by_location_language_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly distinct campaigns, mean ROI and conversion, reach per location and language."""
    return marts.monthly_by_location_language(wide_monthly_view(spark, base_dir))


def monthly_by_duration_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly distinct campaigns, mean conversion and clicks per campaign-length bucket."""
    return marts.monthly_by_duration(wide_monthly_view(spark, base_dir))


def _monthly_sql(keys: list[str], measures: list[str], key_exprs: dict[str, str] | None = None) -> str:
    key_exprs = key_exprs or {}
    select_keys = ", ".join(f"{key_exprs.get(k, k)} AS {k}" for k in keys)
    order = ", ".join(f"{k} NULLS LAST" for k in ["month_date", *keys])
    return (f"SELECT {MONTH} AS month_date, {select_keys}, "
            f"CAST(count(DISTINCT campaign_id) AS BIGINT) AS total_campaigns, {', '.join(measures)} "
            f"FROM wide_monthly GROUP BY ALL ORDER BY {order}")


def _avg(column: str, name: str) -> str:
    return f"CAST(avg({column}) AS DOUBLE) AS {name}"


def _sum(column: str, name: str) -> str:
    return f"CAST(sum({column}) AS BIGINT) AS {name}"


MONTHLY_BY_CHANNEL_VIEW = _monthly_sql(["channel_type"], [
    _avg("conversion_rate", "avg_conversion_rate"), _avg("engagement_score", "avg_engagement_score"),
    _avg("roi", "avg_roi"), _sum("clicks", "total_clicks"), _sum("impressions", "total_impressions")])
MONTHLY_BY_CUSTOMER_SEGMENT_VIEW = _monthly_sql(["customer_segment_type"], [
    _avg("roi", "avg_roi"), _avg("acquisition_cost", "avg_acquisition_cost"),
    _sum("clicks", "total_clicks")])
MONTHLY_BY_TARGET_AUDIENCE_VIEW = _monthly_sql(["audience_type"], [
    _avg("conversion_rate", "avg_conversion_rate"), _avg("engagement_score", "avg_engagement_score"),
    _sum("clicks", "total_clicks")])
MONTHLY_BY_LOCATION_LANGUAGE_VIEW = _monthly_sql(["location", "language_type"], [
    _avg("roi", "avg_roi"), _avg("conversion_rate", "avg_conversion_rate"),
    _sum("impressions", "total_impressions"), _sum("clicks", "total_clicks")])
MONTHLY_BY_DURATION_VIEW = _monthly_sql(["duration_bucket"], [
    _avg("conversion_rate", "avg_conversion_rate"), _sum("clicks", "total_clicks")],
    {"duration_bucket": "CASE duration WHEN 15 THEN 'Short' WHEN 30 THEN 'Medium' WHEN 45 THEN 'Long' "
                        "WHEN 60 THEN 'Extra-long' ELSE 'Undefined' END"})

# The reports as SELECT statements over the views wide_outcome and wide_monthly, by the names they are published under.
REPORT_VIEWS = {
    "campaign_overview": CAMPAIGN_OVERVIEW_VIEW,
    "audience_channel_performance": AUDIENCE_CHANNEL_PERFORMANCE_VIEW,
    "customer_segmentation_insights": CUSTOMER_SEGMENTATION_INSIGHTS_VIEW,
    "campaign_effectiveness_roi": CAMPAIGN_EFFECTIVENESS_ROI_VIEW,
    "time_based_insights": TIME_BASED_INSIGHTS_VIEW,
    "monthly_by_channel": MONTHLY_BY_CHANNEL_VIEW,
    "monthly_by_customer_segment": MONTHLY_BY_CUSTOMER_SEGMENT_VIEW,
    "monthly_by_target_audience": MONTHLY_BY_TARGET_AUDIENCE_VIEW,
    "monthly_by_location_language": MONTHLY_BY_LOCATION_LANGUAGE_VIEW,
    "monthly_by_duration": MONTHLY_BY_DURATION_VIEW,
}

CAMPAIGN_OVERVIEW_SQL = f"{WITH_WIDE_OUTCOME} {CAMPAIGN_OVERVIEW_VIEW}"
AUDIENCE_CHANNEL_PERFORMANCE_SQL = f"{WITH_WIDE_OUTCOME} {AUDIENCE_CHANNEL_PERFORMANCE_VIEW}"
CUSTOMER_SEGMENTATION_INSIGHTS_SQL = f"{WITH_WIDE_OUTCOME} {CUSTOMER_SEGMENTATION_INSIGHTS_VIEW}"
CAMPAIGN_EFFECTIVENESS_ROI_SQL = f"{WITH_WIDE_OUTCOME} {CAMPAIGN_EFFECTIVENESS_ROI_VIEW}"
TIME_BASED_INSIGHTS_SQL = f"{WITH_WIDE_OUTCOME} {TIME_BASED_INSIGHTS_VIEW}"
MONTHLY_BY_CHANNEL_SQL = f"{WITH_WIDE_MONTHLY} {MONTHLY_BY_CHANNEL_VIEW}"
MONTHLY_BY_CUSTOMER_SEGMENT_SQL = f"{WITH_WIDE_MONTHLY} {MONTHLY_BY_CUSTOMER_SEGMENT_VIEW}"
MONTHLY_BY_TARGET_AUDIENCE_SQL = f"{WITH_WIDE_MONTHLY} {MONTHLY_BY_TARGET_AUDIENCE_VIEW}"
MONTHLY_BY_LOCATION_LANGUAGE_SQL = f"{WITH_WIDE_MONTHLY} {MONTHLY_BY_LOCATION_LANGUAGE_VIEW}"
MONTHLY_BY_DURATION_SQL = f"{WITH_WIDE_MONTHLY} {MONTHLY_BY_DURATION_VIEW}"


def publish_warehouse_catalog_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the warehouse under lasting names, define the reports as views on it and count the rows of each."""
    return plan.publish_catalog(spark, tables.campaign_raw(spark, base_dir), warehouse_dir(spark), REPORT_VIEWS)


_STORED = {"clean_campaigns": f"WITH {CLEAN_CTE} SELECT * FROM clean", "fact_marketing": f"{WITH_FACT} SELECT * FROM fact",
           "time_partitioned_performance": f"{WITH_WIDE_OUTCOME} SELECT * FROM wide_outcome", **DIMENSION_SQL}
PUBLISH_WAREHOUSE_CATALOG_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS object_name, '{kind}' AS object_type, (SELECT count(*) FROM ({sql}) AS t) AS rows"
    for kind, objects in (("table", _STORED), ("view", {"campaign_overview": CAMPAIGN_OVERVIEW_SQL, "audience_channel_performance": AUDIENCE_CHANNEL_PERFORMANCE_SQL, "customer_segmentation_insights": CUSTOMER_SEGMENTATION_INSIGHTS_SQL, "campaign_effectiveness_roi": CAMPAIGN_EFFECTIVENESS_ROI_SQL, "time_based_insights": TIME_BASED_INSIGHTS_SQL, "monthly_by_channel": MONTHLY_BY_CHANNEL_SQL, "monthly_by_customer_segment": MONTHLY_BY_CUSTOMER_SEGMENT_SQL, "monthly_by_target_audience": MONTHLY_BY_TARGET_AUDIENCE_SQL, "monthly_by_location_language": MONTHLY_BY_LOCATION_LANGUAGE_SQL, "monthly_by_duration": MONTHLY_BY_DURATION_SQL}))
    for name, sql in objects.items())
