"""Reporting marts over the wide views.

Two generic shapes cover all eleven marts:

* ``threshold_counts`` counts rows on each side of a threshold per group
  (the outcome marts).  A NULL measure counts on neither side, and the
  second count is its own predicate, never "total minus first".
* ``monthly_rollup`` groups by calendar month and keys, counting distinct
  campaigns exactly and averaging or summing measures over every row.

Both are single hash aggregates with map-side partial aggregation, so a hot
group (one location holding a tenth of all rows) is reduced inside each task
before anything is shuffled.  The exact distinct count adds one shuffle keyed
on (group, campaign_id), which spreads a hot group across reducers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.operators.star import month_start


def _sort_keys(columns: list[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in columns]


def threshold_counts(df: DataFrame, keys: list[str], high: tuple[str, Column],
                     low: tuple[str, Column]) -> DataFrame:
    """Per group of ``keys``: rows meeting each of two predicates.

    ``high`` and ``low`` are (output name, predicate) pairs.  Groups with no
    qualifying row still appear with zeros.  Sorted by the first count, then
    the second, both descending; ties are broken by the keys for a stable order.
    """
    (high_name, high_pred), (low_name, low_pred) = high, low
    counts = df.groupBy(*keys).agg(
        F.count_if(high_pred).cast("bigint").alias(high_name),
        F.count_if(low_pred).cast("bigint").alias(low_name),
    )
    return counts.orderBy(F.col(high_name).desc(), F.col(low_name).desc(), *_sort_keys(keys))


@dataclass(frozen=True)
class Measure:
    """One output column of a monthly rollup: ``avg`` or ``sum`` of a column."""

    name: str
    fn: str
    column: str

    def expr(self) -> Column:
        if self.fn == "avg":
            return F.avg(F.col(self.column).cast("double")).alias(self.name)
        if self.fn == "sum":
            return F.sum(F.col(self.column)).cast("bigint").alias(self.name)
        raise ValueError(f"unknown measure function {self.fn!r}")


def monthly_rollup(df: DataFrame, keys: list[str | Column], measures: list[Measure],
                   id_column: str = "campaign_id") -> DataFrame:
    """Per (month_date, keys): exact distinct ids, then the measures.

    ``month_date`` is the first day of the month of ``date``; a NULL date is
    its own group, as is a NULL key.  Averages are unweighted over non-NULL
    values.  Sorted by month ascending with NULL last, then by the keys.
    """
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    grouped = df.groupBy(month_start("date").alias("month_date"), *key_cols)
    out = grouped.agg(F.count_distinct(F.col(id_column)).cast("bigint").alias("total_campaigns"),
                      *[m.expr() for m in measures])
    key_names = ["month_date"] + [c for c in out.columns[1:1 + len(keys)]]
    return out.orderBy(*_sort_keys(key_names))


def campaign_overview(wide_outcome: DataFrame) -> DataFrame:
    """Campaign rows with and without clicks by type, company and audience."""
    clicks = F.col("clicks")
    return threshold_counts(wide_outcome, ["campaign_type_name", "company_name", "audience_type"],
                            ("successful_campaigns", clicks > 0),
                            ("unsuccessful_campaigns", clicks == 0))


def audience_channel_performance(wide_outcome: DataFrame) -> DataFrame:
    """Campaign rows with and without impressions by channel and audience."""
    impressions = F.col("impressions")
    return threshold_counts(wide_outcome, ["channel_type", "audience_type"],
                            ("campaigns_with_impressions", impressions > 0),
                            ("campaigns_without_impressions", impressions == 0))


def customer_segmentation_insights(wide_outcome: DataFrame, threshold: float = 0.05) -> DataFrame:
    """High- and low-conversion rows by customer segment and language (0.05 is low)."""
    rate = F.col("conversion_rate")
    return threshold_counts(wide_outcome, ["customer_segment_type", "language_type"],
                            ("high_conversion_campaigns", rate > threshold),
                            ("low_conversion_campaigns", rate <= threshold))


def campaign_effectiveness_roi(wide_outcome: DataFrame) -> DataFrame:
    """Positive- and non-positive-ROI rows by campaign type and company."""
    roi = F.col("roi")
    return threshold_counts(wide_outcome, ["campaign_type_name", "company_name"],
                            ("positive_roi_campaigns", roi > 0),
                            ("negative_roi_campaigns", roi <= 0))


def time_based_insights(time_partitioned: DataFrame, threshold: int = 50,
                        keys: tuple[str, ...] = ("campaign_id", "date")) -> DataFrame:
    """High- and low-engagement rows per campaign id and date (50 is low)."""
    score = F.col("engagement_score")
    return threshold_counts(time_partitioned, list(keys),
                            ("high_engagement_campaigns", score > threshold),
                            ("low_engagement_campaigns", score <= threshold))


def monthly_by_channel(wide_monthly: DataFrame) -> DataFrame:
    """Monthly distinct campaigns, mean rates and total reach per channel."""
    return monthly_rollup(wide_monthly, ["channel_type"], [
        Measure("avg_conversion_rate", "avg", "conversion_rate"),
        Measure("avg_engagement_score", "avg", "engagement_score"),
        Measure("avg_roi", "avg", "roi"),
        Measure("total_clicks", "sum", "clicks"),
        Measure("total_impressions", "sum", "impressions"),
    ])


def monthly_by_customer_segment(wide_monthly: DataFrame) -> DataFrame:
    """Monthly distinct campaigns, mean ROI and cost, and clicks per segment."""
    return monthly_rollup(wide_monthly, ["customer_segment_type"], [
        Measure("avg_roi", "avg", "roi"),
        Measure("avg_acquisition_cost", "avg", "acquisition_cost"),
        Measure("total_clicks", "sum", "clicks"),
    ])


def monthly_by_target_audience(wide_monthly: DataFrame) -> DataFrame:
    """Monthly distinct campaigns, mean conversion and engagement, clicks per audience."""
    return monthly_rollup(wide_monthly, ["audience_type"], [
        Measure("avg_conversion_rate", "avg", "conversion_rate"),
        Measure("avg_engagement_score", "avg", "engagement_score"),
        Measure("total_clicks", "sum", "clicks"),
    ])


def monthly_by_location_language(wide_monthly: DataFrame) -> DataFrame:
    """Monthly distinct campaigns, mean ROI and conversion, reach per location and language."""
    return monthly_rollup(wide_monthly, ["location", "language_type"], [
        Measure("avg_roi", "avg", "roi"),
        Measure("avg_conversion_rate", "avg", "conversion_rate"),
        Measure("total_impressions", "sum", "impressions"),
        Measure("total_clicks", "sum", "clicks"),
    ])


# Campaign length in days, by exact value, and its bucket name; anything else is 'Undefined'.
DURATION_BUCKETS = ((15, "Short"), (30, "Medium"), (45, "Long"), (60, "Extra-long"))


def duration_bucket(duration: Column) -> Column:
    """Bucket name of a duration in days, by equality."""
    expr = None
    for days, name in DURATION_BUCKETS:
        expr = (F.when(duration == days, F.lit(name)) if expr is None
                else expr.when(duration == days, F.lit(name)))
    return expr.otherwise(F.lit("Undefined"))


def monthly_by_duration(wide_monthly: DataFrame) -> DataFrame:
    """Monthly distinct campaigns, mean conversion and clicks per length bucket."""
    return monthly_rollup(wide_monthly, [duration_bucket(F.col("duration")).alias("duration_bucket")], [
        Measure("avg_conversion_rate", "avg", "conversion_rate"),
        Measure("total_clicks", "sum", "clicks"),
    ])


# The eleven marts, by name, with the wide view each reads.
OUTCOME_MARTS = {
    "campaign_overview": campaign_overview,
    "audience_channel_performance": audience_channel_performance,
    "customer_segmentation_insights": customer_segmentation_insights,
    "campaign_effectiveness_roi": campaign_effectiveness_roi,
}
MONTHLY_MARTS = {
    "monthly_by_channel": monthly_by_channel,
    "monthly_by_customer_segment": monthly_by_customer_segment,
    "monthly_by_target_audience": monthly_by_target_audience,
    "monthly_by_location_language": monthly_by_location_language,
    "monthly_by_duration": monthly_by_duration,
}
