"""Warehouse queries: cleaning, the star schema, the wide views and the month store.

Each ``*_job`` function takes ``(spark, base_dir)``, reads the landed tables
under ``base_dir`` and returns a DataFrame.  Jobs whose purpose includes
storing a table replace it in the warehouse folder, publish it in the catalog
under its name and return what they stored, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.functions.codebooks import CODE_BOOKS
from marquee.jobs.sqlparts import (
    CLEAN_CTE, MONTH, VALID_METRICS, WITH_FACT, WITH_WIDE_MONTHLY, WITH_WIDE_OUTCOME,
    dimension_select, sql_cost, sql_date, sql_duration,
)
from marquee.operators import cleaning, star
from marquee.plans import warehouse as plan
from marquee.session import warehouse_dir
from marquee.sources import tables
from marquee.sources.store import TableStore


def clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean campaign table computed from ``campaign_raw`` (not stored)."""
    return cleaning.clean_campaigns(tables.campaign_raw(spark, base_dir))


def fact(spark: SparkSession, base_dir: str) -> DataFrame:
    return star.fact_marketing(clean(spark, base_dir))


def wide_outcome_view(spark: SparkSession, base_dir: str) -> DataFrame:
    return star.wide_outcome(fact(spark, base_dir))


def wide_monthly_view(spark: SparkSession, base_dir: str) -> DataFrame:
    return star.wide_monthly(fact(spark, base_dir))


def _store(spark: SparkSession) -> TableStore:
    """The lasting warehouse, in which a rerun replaces the tables of the run before."""
    return TableStore(spark, warehouse_dir(spark))


# --- cleaning -----------------------------------------------------------------

def clean_campaigns_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean the raw rows, store the clean table and its NULL profile; return the stored table."""
    store = _store(spark)
    cleaned = plan.run_cleaning(store, tables.campaign_raw(spark, base_dir))
    store.publish(plan.CLEAN, plan.NULL_PROFILE)
    return cleaned


CLEAN_CAMPAIGNS_SQL = f"WITH {CLEAN_CTE} SELECT * FROM clean"


def campaign_null_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULLs per parsed column over every raw row, before any filter."""
    return cleaning.null_profile(cleaning.parse_raw(tables.campaign_raw(spark, base_dir)))


_PARSED = {
    "campaign_id": "Campaign_ID", "company": "Company", "campaign_type": "Campaign_Type",
    "target_audience": "Target_Audience", "duration": sql_duration("Duration"),
    "channel_used": "Channel_Used", "conversion_rate": "Conversion_Rate",
    "acquisition_cost": sql_cost("Acquisition_Cost"), "roi": "ROI", "location": "Location",
    "language": "Language", "clicks": "Clicks", "impressions": "Impressions",
    "engagement_score": "Engagement_Score", "customer_segment": "Customer_Segment",
    "date": sql_date("Date"),
}
CAMPAIGN_NULL_PROFILE_SQL = "SELECT " + ", ".join(
    f"CAST(count(*) FILTER (WHERE {expr} IS NULL) AS BIGINT) AS {name}"
    for name, expr in _PARSED.items()) + " FROM campaign_raw"


def quarantine_bad_rows_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw rows breaking a validation rule, with the first rule broken; stored as a table."""
    store = _store(spark)
    bad = plan.run_quarantine(store, tables.campaign_raw(spark, base_dir))
    store.publish("quarantine", "valid_campaigns")
    return bad


QUARANTINE_BAD_ROWS_SQL = f"""
SELECT Campaign_ID, Company, Campaign_Type, Target_Audience, Duration, Channel_Used,
       Conversion_Rate, Acquisition_Cost, ROI, Location, Language, Clicks, Impressions,
       Engagement_Score, Customer_Segment, Date, source_file, reason
FROM (
  SELECT *, CASE
    WHEN NOT ({VALID_METRICS}) THEN 'metric'
    WHEN Acquisition_Cost IS NOT NULL AND {sql_cost('Acquisition_Cost')} IS NULL THEN 'cost'
    WHEN Date IS NOT NULL AND ({sql_date('Date')}) IS NULL THEN 'date'
    WHEN Duration IS NOT NULL AND ({sql_duration('Duration')}) IS NULL THEN 'duration'
  END AS reason
  FROM campaign_raw
) AS t
WHERE reason IS NOT NULL"""


# --- star schema ----------------------------------------------------------------

def _dimension_job(table: str):
    book = CODE_BOOKS[table]

    def job(spark: SparkSession, base_dir: str) -> DataFrame:
        store = _store(spark)
        store.write(table, star.build_dimension(clean(spark, base_dir), book))
        store.publish(table)
        return store.read(table)

    job.__name__ = f"{table}_job"
    job.__doc__ = (f"Distinct clean {book.clean_column} labels with their code-book ids, "
                   f"stored as table {table}.")
    return job


dim_campaign_job = _dimension_job("dim_campaign")
dim_channel_job = _dimension_job("dim_channel")
dim_company_job = _dimension_job("dim_company")
dim_customer_segment_job = _dimension_job("dim_customer_segment")
dim_language_job = _dimension_job("dim_language")
dim_target_audience_job = _dimension_job("dim_target_audience")

DIMENSION_SQL = {name: f"WITH {CLEAN_CTE} {dimension_select(book)}"
                 for name, book in CODE_BOOKS.items()}
DIM_CAMPAIGN_SQL = DIMENSION_SQL["dim_campaign"]
DIM_CHANNEL_SQL = DIMENSION_SQL["dim_channel"]
DIM_COMPANY_SQL = DIMENSION_SQL["dim_company"]
DIM_CUSTOMER_SEGMENT_SQL = DIMENSION_SQL["dim_customer_segment"]
DIM_LANGUAGE_SQL = DIMENSION_SQL["dim_language"]
DIM_TARGET_AUDIENCE_SQL = DIMENSION_SQL["dim_target_audience"]


def fact_marketing_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The campaign fact, stored by month of date and read back."""
    store = _store(spark)
    stored = plan.store_fact(store, star.fact_marketing(clean(spark, base_dir)))
    store.publish(plan.FACT)
    return stored


FACT_MARKETING_SQL = f"{WITH_FACT} SELECT * FROM fact"


def build_star_schema_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean, then store the six dimensions and the fact; return the stored fact."""
    store = _store(spark)
    stored = plan.run_star_schema(store, tables.campaign_raw(spark, base_dir))
    store.publish(plan.CLEAN, plan.NULL_PROFILE, *stored)
    return stored[plan.FACT]


BUILD_STAR_SCHEMA_SQL = FACT_MARKETING_SQL


def wide_outcome_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fact rows with all six ids turned back into labels."""
    return wide_outcome_view(spark, base_dir)


WIDE_OUTCOME_SQL = f"{WITH_WIDE_OUTCOME} SELECT * FROM wide_outcome"


def wide_monthly_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fact rows with five ids turned into labels and the location kept."""
    return wide_monthly_view(spark, base_dir)


WIDE_MONTHLY_SQL = f"{WITH_WIDE_MONTHLY} SELECT * FROM wide_monthly"


# --- the month-partitioned outcome store ------------------------------------------

def time_partitioned_performance_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every wide outcome row with month_date, stored partitioned by month and read back."""
    store = _store(spark)
    stored = plan.store_time_partitioned(store, wide_outcome_view(spark, base_dir))
    store.publish(plan.TIME_PARTITIONED)
    return stored


TIME_PARTITIONED_PERFORMANCE_SQL = (
    f"{WITH_WIDE_OUTCOME} SELECT *, {MONTH} AS month_date FROM wide_outcome")

# The month read back by the partition-pruning query.
PRUNED_MONTH = "2024-03-01"


def partition_pruned_month_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """One month of the stored outcome rows; the scan lists only that month's folder."""
    store = _store(spark)
    plan.store_time_partitioned(store, wide_outcome_view(spark, base_dir))
    return plan.read_month(store, PRUNED_MONTH)


PARTITION_PRUNED_MONTH_SQL = (
    f"{WITH_WIDE_OUTCOME} SELECT *, {MONTH} AS month_date FROM wide_outcome "
    f"WHERE {MONTH} = DATE '{PRUNED_MONTH}'")
