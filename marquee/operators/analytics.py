"""Analytical reports over the fact, the wide views and the clean table.

Where a report needs a per-group statistic next to each row (anomalies,
shares, ranks), the statistic is computed by an aggregate first and joined
back, instead of a window over the raw rows: a window partitioned by a hot
group would put all of that group's rows into one task.  Windows are used
only over already-aggregated rows, or with a small per-group limit that
Spark applies before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.star import month_start


def campaign_kpis(fact: DataFrame) -> DataFrame:
    """Click-through rate and cost per click for every fact row."""
    clicks, impressions = F.col("clicks"), F.col("impressions")
    cost = F.col("acquisition_cost").cast("double")
    return fact.select(
        "campaign_id", "channel_id", "date",
        F.when(impressions != 0, clicks.cast("double") / impressions.cast("double")).alias("ctr"),
        F.when((clicks != 0) & cost.isNotNull(), cost / clicks.cast("double")).alias("cost_per_click"),
    )


def channel_segment_cube(wide_outcome: DataFrame) -> DataFrame:
    """Rows, clicks and impressions for every grouping of channel and segment.

    ``grouping_level`` is Spark's grouping id: 0 both kept, 1 segment rolled
    up, 2 channel rolled up, 3 grand total.  One expand plus one partial and
    final aggregate computes all four groupings together.
    """
    return (wide_outcome.cube("channel_type", "customer_segment_type")
            .agg(F.grouping_id().cast("int").alias("grouping_level"),
                 F.count(F.lit(1)).cast("bigint").alias("rows"),
                 F.sum("clicks").cast("bigint").alias("total_clicks"),
                 F.sum("impressions").cast("bigint").alias("total_impressions"))
            .select("grouping_level", "channel_type", "customer_segment_type", "rows",
                    "total_clicks", "total_impressions"))


def top_campaigns_by_roi(wide_monthly: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` highest-ROI rows of each (month, channel): roi descending, then id ascending.

    ``row_number() <= k`` lets Spark insert a group limit before the shuffle,
    so each task forwards at most ``k`` rows per group however large the group.
    """
    month = month_start("date").alias("month_date")
    w = Window.partitionBy("month_date", "channel_type").orderBy(
        F.col("roi").desc_nulls_last(), F.col("campaign_id").asc_nulls_last())
    return (wide_monthly.select(month, "channel_type", "campaign_id", "roi")
            .withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k)
            .select("month_date", "channel_type", F.col("rank").cast("int"), "campaign_id", "roi"))


def roi_percentiles_by_channel(wide_monthly: DataFrame) -> DataFrame:
    """Exact median and 90th percentile of ROI per channel, linearly interpolated.

    ``percentile`` keeps a value-to-count map per group and merges maps across
    tasks, so its memory follows the number of distinct ROI values, not rows.
    """
    pct = F.percentile(F.col("roi"), F.array(F.lit(0.5), F.lit(0.9)))
    return (wide_monthly.groupBy("channel_type")
            .agg(F.count(F.lit(1)).cast("bigint").alias("rows"), pct.alias("p"))
            .select("channel_type", "rows", F.col("p")[0].alias("median_roi"),
                    F.col("p")[1].alias("p90_roi")))


def monthly_channel_clicks(wide_monthly: DataFrame, key: str) -> DataFrame:
    """Clicks per (key, month) over rows with a date."""
    return (wide_monthly.filter(F.col("date").isNotNull())
            .groupBy(key, month_start("date").alias("month_date"))
            .agg(F.sum("clicks").cast("bigint").alias("total_clicks")))


def running_clicks_by_company(wide_monthly: DataFrame) -> DataFrame:
    """Monthly and cumulative clicks per company, over the monthly totals."""
    monthly = monthly_channel_clicks(wide_monthly, "company_name").withColumnRenamed(
        "total_clicks", "monthly_clicks")
    w = (Window.partitionBy("company_name").orderBy("month_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return monthly.withColumn("cumulative_clicks", F.sum("monthly_clicks").over(w).cast("bigint"))


def channel_month_over_month(wide_monthly: DataFrame) -> DataFrame:
    """Monthly clicks per channel next to the same channel's previous calendar month.

    A join of the monthly totals with themselves shifted by one month, so a
    gap month gives NULL rather than the last month that had rows.
    """
    monthly = monthly_channel_clicks(wide_monthly, "channel_type")
    prev = monthly.select(F.col("channel_type").alias("p_channel"),
                          F.add_months("month_date", 1).alias("p_month"),
                          F.col("total_clicks").alias("prev_month_clicks"))
    joined = monthly.join(prev, monthly["channel_type"].eqNullSafe(prev["p_channel"])
                          & (monthly["month_date"] == prev["p_month"]), "left")
    growth = F.when(F.col("prev_month_clicks") != 0,
                    F.col("total_clicks") / F.col("prev_month_clicks") - 1)
    return joined.select("channel_type", "month_date", "total_clicks", "prev_month_clicks",
                         growth.cast("double").alias("growth"))


def conversion_anomalies(fact: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Fact rows whose conversion rate lies over ``threshold`` population SDs from the channel-month mean."""
    rows = fact.filter(F.col("date").isNotNull()).withColumn("month_date", month_start("date"))
    stats = (rows.groupBy(F.col("channel_id").alias("s_channel"), F.col("month_date").alias("s_month"))
             .agg(F.avg("conversion_rate").alias("group_mean"),
                  F.stddev_pop("conversion_rate").alias("group_stddev")))
    # One row for each channel and month, so always small enough to broadcast.
    joined = rows.join(F.broadcast(stats), rows["channel_id"].eqNullSafe(stats["s_channel"])
                       & (rows["month_date"] == stats["s_month"]))
    z = (F.col("conversion_rate") - F.col("group_mean")) / F.col("group_stddev")
    return (joined.filter((F.col("group_stddev") > 0)
                          & (F.abs(F.col("conversion_rate") - F.col("group_mean"))
                             > threshold * F.col("group_stddev")))
            .select("campaign_id", "channel_id", "month_date", "conversion_rate", "group_mean",
                    "group_stddev", z.alias("z_score")))


def location_concentration(clean: DataFrame) -> DataFrame:
    """Rows and share of all clean rows per location, with a competition rank.

    The rank of a location is one plus the number of locations with more
    rows.  It is computed over the histogram of per-location counts (at most
    a few thousand distinct counts even for billions of rows) and joined
    back, so no single task sorts every location.  The total is a scalar
    subquery.
    """
    total = clean.select(F.count(F.lit(1))).scalar()
    per_location = (clean.filter(F.col("location").isNotNull())
                    .groupBy("location").agg(F.count(F.lit(1)).alias("rows")))
    histogram = per_location.groupBy("rows").agg(F.count(F.lit(1)).alias("locations"))
    above = Window.orderBy(F.col("rows").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = histogram.select("rows", (F.coalesce(F.sum("locations").over(above), F.lit(0)) + 1)
                             .cast("int").alias("rank"))
    # Distinct counts add up to at most all rows, so a trillion rows have at most 1.5 million of them.
    return (per_location.join(F.broadcast(ranks), "rows")
            .select("location", F.col("rows").cast("bigint"),
                    (F.col("rows") / total).cast("double").alias("share"), "rank"))


def audience_gender_age_summary(clean: DataFrame) -> DataFrame:
    """Rows, distinct campaigns, clicks and mean conversion per (gender, age group)."""
    return (clean.groupBy("gender", "age_group")
            .agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
                 F.count_distinct("campaign_id").cast("bigint").alias("campaigns"),
                 F.sum("clicks").cast("bigint").alias("total_clicks"),
                 F.avg("conversion_rate").cast("double").alias("avg_conversion_rate")))
