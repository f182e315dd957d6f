"""Approximate answers from small summaries, for dashboards over very large tables.

* distinct campaigns: HyperLogLog++ (``approx_count_distinct``), one small
  register array per group, merged across tasks;
* ROI quantiles: the Greenwald-Khanna summary behind ``percentile_approx``;
* frequent locations: Spark's frequent-items sketch (``approx_top_k``), of bounded
  size whatever the number of distinct locations;
* sampled totals: a seeded row sample scaled by the sampling rate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.star import month_start


def approx_distinct_campaigns_monthly(wide_monthly: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct campaign ids per (month, channel); relative standard error ``rsd``."""
    return (wide_monthly.groupBy(month_start("date").alias("month_date"), "channel_type")
            .agg(F.approx_count_distinct("campaign_id", rsd).cast("bigint").alias("approx_campaigns")))


def approx_roi_quantiles(wide_monthly: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Estimated ROI quartiles and 95th percentile per channel; rank error about 1/accuracy."""
    q = F.percentile_approx("roi", [0.25, 0.5, 0.75, 0.95], accuracy)
    return (wide_monthly.groupBy("channel_type")
            .agg(F.count(F.lit(1)).cast("bigint").alias("rows"), q.alias("q"))
            .select("channel_type", "rows", *[F.col("q")[i].cast("double").alias(name)
                                              for i, name in enumerate(["q25", "q50", "q75", "q95"])]))


def frequent_items(df: DataFrame, column: str, k: int = 10, tracked: int = 100_000) -> DataFrame:
    """The ``k`` most frequent non-NULL values of ``column`` with approximate counts, in one pass.

    Counts are exact while there are fewer than about ``tracked`` distinct values.  Beyond that
    rare values share counters, and the error stays below 5 / ``tracked`` of the number of rows.
    """
    top = df.filter(F.col(column).isNotNull()).agg(F.expr(f"approx_top_k(`{column}`, {k}, {tracked})").alias("top"))
    return (top.select(F.explode("top").alias("t"))
            .select(F.col("t.item").alias(column), F.col("t.count").alias("approx_rows"))
            .orderBy(F.col("approx_rows").desc(), F.col(column)))


def sampled_sum_estimate(wide_monthly: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Total clicks per channel estimated from a seeded sample of the rows.

    Rows are drawn by a hash of the seed and all their values, so one seed gives the same
    sample however the rows are ordered or partitioned.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in wide_monthly.columns]), F.lit(1_000_000))
    sample = wide_monthly.filter(draw < int(fraction * 1_000_000))
    return (sample.groupBy("channel_type")
            .agg(F.count(F.lit(1)).cast("bigint").alias("sampled_rows"),
                 (F.coalesce(F.sum("clicks"), F.lit(0)) / F.lit(fraction)).cast("double")
                 .alias("estimated_clicks")))
