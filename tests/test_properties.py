"""Queries without an exact SQL statement, checked against their definitions."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from marquee.jobs import analysis, streams, warehouse
from marquee.operators import models, star
from marquee.sources import tables
from marquee.sources.csv import read_csv
from tests.conftest import data_root, duckdb_frame

MID = os.path.join(data_root(), "sf0.01") if os.environ.get("TEST_DATA_DIR") else None


def test_approx_distinct_within_bounds(spark, small_dir):
    got = analysis.approx_distinct_campaigns_monthly_job(spark, small_dir).toPandas()
    exact = duckdb_frame(small_dir, analysis.APPROX_DISTINCT_CAMPAIGNS_MONTHLY_SQL)
    for frame in (got, exact):
        frame["month_date"] = pd.to_datetime(frame["month_date"])
    merged = got.merge(exact, on=["month_date", "channel_type"], how="outer", suffixes=("", "_x"))
    err = (merged["approx_campaigns"] - merged["approx_campaigns_x"]).abs() / merged["approx_campaigns_x"]
    assert (err <= 0.10).all() and (err <= 0.05).mean() >= 0.95


def test_approx_quantiles_within_rank_error(spark):
    got = analysis.approx_roi_quantiles_job(spark, MID).toPandas()
    wide = warehouse.wide_monthly_view(spark, MID).select("channel_type", "roi").toPandas()
    for _, row in got.iterrows():
        values = np.sort(wide[wide["channel_type"].isna() if row["channel_type"] is None
                              else wide["channel_type"] == row["channel_type"]]["roi"].to_numpy())
        n = len(values)
        assert n == row["rows"]
        for p, col in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75"), (0.95, "q95")]:
            lo = np.searchsorted(values, row[col], "left")
            hi = np.searchsorted(values, row[col], "right")
            assert hi > lo, "the estimate is a value of the group"
            target = p * n
            assert min(abs(r - target) for r in (lo, hi - 1)) <= 0.01 * n + 1


def test_top_locations_cover_heavy_hitters(spark):
    got = analysis.approx_top_locations_job(spark, MID).toPandas()
    exact = (warehouse.clean(spark, MID).filter("location IS NOT NULL")
             .groupBy("location").count().toPandas().set_index("location")["count"])
    n = warehouse.clean(spark, MID).count()
    assert len(got) == 10
    for _, row in got.iterrows():
        assert abs(row["approx_rows"] - exact[row["location"]]) <= 0.001 * n
    tenth = exact.sort_values(ascending=False).iloc[9]
    must = set(exact[exact > tenth + 0.002 * n].index)
    assert must <= set(got["location"])


def test_sample_is_seeded_and_scaled(spark, small_dir):
    a = analysis.sampled_clicks_estimate_job(spark, small_dir).toPandas().sort_values("channel_type")
    b = analysis.sampled_clicks_estimate_job(spark, small_dir).toPandas().sort_values("channel_type")
    assert a.equals(b)
    assert a["sampled_rows"].sum() < warehouse.wide_monthly_view(spark, small_dir).count()


def test_kmeans_is_a_fixed_point(spark):
    # Made-up rows with unique ids, so each output row maps back to its features.
    rng = np.random.default_rng(3)
    n = 3000
    rows = [(i, float(a), float(b), int(c)) for i, (a, b, c) in
            enumerate(zip(rng.gamma(2, 0.03, n), rng.normal(4, 2, n), rng.integers(1, 101, n)))]
    clean = spark.createDataFrame(rows, "campaign_id long, conversion_rate double, roi double, "
                                        "engagement_score int")
    got = models.kmeans_segments(clean, k=5).toPandas().sort_values("campaign_id")
    feats = np.array([r[1:] for r in rows], dtype=float)
    z = (feats - feats.mean(axis=0)) / feats.std(axis=0)
    labels = got["cluster"].to_numpy()
    assert set(labels) == set(range(5))
    centroids = np.array([z[labels == c].mean(axis=0) for c in range(5)])
    dist = np.sqrt(((z[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2))
    own = dist[np.arange(n), labels]
    assert np.allclose(own, got["distance"].to_numpy(), atol=1e-6)
    assert (own <= dist.min(axis=1) + 1e-6).all()


def test_kmeans_computes_its_rows_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    rows = spark.range(1000).selectExpr("id AS campaign_id", "id % 5 / 10 AS conversion_rate", "id % 7 / 7 AS roi", "cast(id % 10 AS int) AS engagement_score")
    clean = rows.mapInPandas(count, "campaign_id long, conversion_rate double, roi double, engagement_score int")
    assert models.kmeans_segments(clean, k=5).count() == 1000 and seen.value == 1000


def test_kmeans_covers_every_clean_row(spark):
    got = analysis.campaign_kmeans_segments_job(spark, MID)
    assert got.count() == warehouse.clean(spark, MID).count()


def test_propensity_model_quality(spark):
    scores = analysis.deposit_propensity_model_job(spark, MID).toPandas()
    contacts = tables.bank_contacts(spark, MID).dropDuplicates().toPandas()
    assert scores["client_id"].is_unique and len(scores) == contacts["client_id"].nunique()
    assert scores["score"].between(0, 1).all()
    merged = contacts.merge(scores, on="client_id")
    held = merged[(merged["client_id"] % 5 == 0) & merged["y"].notna()]
    train = merged[(merged["client_id"] % 5 != 0) & merged["y"].notna()]
    label = (held["y"] == "yes").astype(int).to_numpy()

    def auc(score):
        order = np.argsort(score, kind="mergesort")
        ranks = np.empty(len(score))
        ranks[order] = np.arange(1, len(score) + 1)
        pos = label == 1
        return (ranks[pos].sum() - pos.sum() * (pos.sum() + 1) / 2) / (pos.sum() * (~pos).sum())

    model_auc = auc(held["score"].to_numpy())
    assert model_auc >= 0.75 and model_auc >= auc(held["duration"].to_numpy().astype(float))
    assert abs(train["score"].mean() - (train["y"] == "yes").mean()) <= 0.02


def test_publish_keeps_a_campaign_in_one_partition(spark, small_dir):
    records = streams.stream_publish_records_job(spark, small_dir)
    per_id = records.groupBy("Campaign_ID").agg(F.count_distinct("partition")).toPandas()
    assert (per_id.iloc[:, 1] == 1).all()
    assert records.filter("partition < 0 OR partition > 9").count() == 0


def test_partitioned_read_prunes_other_months(spark, small_dir):
    df = warehouse.partition_pruned_month_job(spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    filters = plan.split("PartitionFilters: [")[1].split("]")[0]
    assert "month_date" in filters and "2024-03-01" in filters


def test_star_schema_laws(spark, small_dir):
    fact = warehouse.build_star_schema_job(spark, small_dir)
    assert fact.count() == warehouse.clean(spark, small_dir).count()
    assert star.fact_marketing(warehouse.clean(spark, small_dir)).exceptAll(fact).count() == 0
