"""Sketch-based, sampled, model and bank-contact queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.jobs.sqlparts import MONTH, WITH_WIDE_MONTHLY
from marquee.jobs.warehouse import clean, wide_monthly_view
from marquee.operators import bank, models, sketches
from marquee.session import run_dir
from marquee.sources import tables

# Seed of the row sample behind the sampled estimate.
SAMPLE_SEED = 42


def approx_distinct_campaigns_monthly_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct campaigns per month and channel."""
    return sketches.approx_distinct_campaigns_monthly(wide_monthly_view(spark, base_dir))


APPROX_DISTINCT_CAMPAIGNS_MONTHLY_SQL = f"""{WITH_WIDE_MONTHLY}
SELECT {MONTH} AS month_date, channel_type, CAST(count(DISTINCT campaign_id) AS BIGINT) AS approx_campaigns
FROM wide_monthly GROUP BY ALL"""


def approx_roi_quantiles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated ROI quartiles and 95th percentile per channel."""
    return sketches.approx_roi_quantiles(wide_monthly_view(spark, base_dir))


def approx_top_locations_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most frequent clean locations with approximate counts, in one pass."""
    return sketches.frequent_items(clean(spark, base_dir), "location", k=10)


def sampled_clicks_estimate_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total clicks per channel estimated from a seeded ten-percent row sample."""
    return sketches.sampled_sum_estimate(wide_monthly_view(spark, base_dir), 0.1, SAMPLE_SEED)


def campaign_kmeans_segments_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five performance segments of clean rows by conversion, ROI and engagement."""
    return models.kmeans_segments(clean(spark, base_dir), k=5)


def deposit_feature_lift_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deposit rate and lift per value of each client feature."""
    return bank.deposit_feature_lift(tables.bank_contacts(spark, base_dir))


_D = "(SELECT DISTINCT * FROM bank_contacts)"
DEPOSIT_FEATURE_LIFT_SQL = f"""
WITH b AS (SELECT * FROM {_D} AS d WHERE y IS NOT NULL),
o AS (SELECT avg(CASE WHEN y = 'yes' THEN 1.0 ELSE 0.0 END) AS r FROM b),
u AS ({' UNION ALL '.join(f"SELECT '{c}' AS feature, CAST({c} AS VARCHAR) AS value, y FROM b" for c in bank.CATEGORICAL)})
SELECT feature, value, CAST(count(*) AS BIGINT) AS contacts,
       CAST(count(*) FILTER (WHERE y = 'yes') AS BIGINT) AS deposits,
       count(*) FILTER (WHERE y = 'yes') / count(*) AS rate,
       (count(*) FILTER (WHERE y = 'yes') / count(*)) / (SELECT r FROM o) AS lift
FROM u GROUP BY feature, value"""


def deposit_rate_by_month_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly contacts and term-deposit take-up."""
    return bank.deposit_rate_by_month(tables.bank_contacts(spark, base_dir))


DEPOSIT_RATE_BY_MONTH_SQL = f"""
SELECT {MONTH} AS month_date, CAST(count(*) AS BIGINT) AS contacts, CAST(count(y) AS BIGINT) AS labelled,
       CAST(count(*) FILTER (WHERE y = 'yes') AS BIGINT) AS deposits,
       CASE WHEN count(y) > 0 THEN count(*) FILTER (WHERE y = 'yes') / count(y) END AS rate,
       avg(CAST(duration AS DOUBLE)) AS mean_call_seconds
FROM {_D} AS d GROUP BY ALL"""


def bank_contacts_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing and unknown values and distinct values per column, plus duplicate rows."""
    return bank.profile(tables.bank_contacts(spark, base_dir))


def _profile_sql() -> str:
    text = ["job", "marital", "education", "credit", "housing", "loan", "contact", "day_of_week",
            "poutcome", "y"]
    columns = ["client_id", "age", "job", "marital", "education", "credit", "housing", "loan", "contact",
               "day_of_week", "duration", "campaign", "pdays", "previous", "poutcome", "emp_var_rate",
               "cons_price_idx", "cons_conf_idx", "euribor3m", "nr_employed", "y", "date"]
    parts = []
    for c in columns:
        unknown = f"count(*) FILTER (WHERE {c} = 'unknown')" if c in text else "0"
        parts.append(f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS nulls, "
                     f"CAST({unknown} AS BIGINT) AS unknowns, CAST(count(DISTINCT {c}) AS BIGINT) AS distinct_values "
                     f"FROM bank_contacts")
    parts.append(f"SELECT '*', CAST((SELECT count(*) FROM bank_contacts) - (SELECT count(*) FROM {_D} AS d) AS BIGINT), "
                 f"CAST(0 AS BIGINT), CAST((SELECT count(*) FROM {_D} AS d) AS BIGINT)")
    return " UNION ALL ".join(parts)


BANK_CONTACTS_PROFILE_SQL = _profile_sql()


def deposit_propensity_model_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train and store a deposit propensity model; score every client; store held-out AUC."""
    folder = run_dir(spark, "deposit_propensity_model")
    scores, metrics = models.train_propensity(tables.bank_contacts(spark, base_dir), f"{folder}/model")
    spark.createDataFrame([(float(metrics["held_out_auc"]), float(metrics["duration_auc"]))],
                          "held_out_auc double, duration_auc double").coalesce(1).write.json(f"{folder}/metrics")
    return scores


def deposit_feature_importance_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Client and call features ranked by mutual information with the deposit outcome."""
    return bank.feature_importance(tables.bank_contacts(spark, base_dir))


def deposit_call_plan_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rank all clients for the next deposit calls; store the models and the gains of each tenth of the calls."""
    folder = run_dir(spark, "deposit_call_plan")
    plan, gains = models.deposit_call_plan(tables.bank_contacts(spark, base_dir), folder)
    gains.coalesce(1).write.parquet(f"{folder}/gains")
    return plan
