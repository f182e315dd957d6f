"""A withdrawn delivery leaves the stored warehouse as if it had never come, also after a stopped withdrawal."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marquee.functions.codebooks import CODE_BOOKS
from marquee.operators import cleaning, star
from marquee.plans.deliveries import RAW_SCHEMA
from marquee.plans.withdrawal import DeliveredWarehouse
from marquee.session import run_dir


def row(campaign: int, file: str, clicks: int = 5, channel: str = "Email", day: str = "2024-03-01"):
    return (campaign, "TechCorp", "Search", "Men 18-24", "30 days", channel, 0.1, "$1.00", 1.0, "Town", "French",
            clicks, 10, 50, "Foodies", day, file)


# Made-up deliveries: b repeats rows of a and c, and brings a label and a month of its own.
ROWS = [row(1, "a"), row(2, "a"), row(1, "b"), row(2, "b", 6), row(3, "b", channel="Podcast"), row(4, "b", day="2023-01-01"),
        row(5, "b"), row(5, "b"), row(5, "c"), row(6, "c")]


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def check(warehouse, raw):
    clean = cleaning.clean_campaigns(raw)
    assert same(warehouse.clean.read(), clean) and same(warehouse.fact.read(), star.fact_marketing(clean)) and same(warehouse.raw.read(), raw)
    for name, book in CODE_BOOKS.items():
        assert same(warehouse.dimensions.read(name), star.build_dimension(clean, book))


def test_a_withdrawal_equals_a_rebuild_without_the_delivery(spark, monkeypatch):
    days = {"a": "2024-03-04", "b": "2024-03-11", "c": "2024-04-01"}
    raw = spark.createDataFrame(ROWS, [*RAW_SCHEMA.names[:-1]]).withColumn(
        "landed_at", F.to_timestamp(F.element_at(F.create_map(*[F.lit(x) for kv in days.items() for x in kv]), F.col("source_file"))))
    raw = raw.select([F.col(f.name).cast(f.dataType) for f in RAW_SCHEMA.fields])
    root = run_dir(spark, "warehouse")
    DeliveredWarehouse(spark, root).load(raw)
    kept = DeliveredWarehouse(spark, root).clean.folders["2024-03"]

    def stop(self, run, months):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(DeliveredWarehouse, "_rebuild", stop)
        DeliveredWarehouse(spark, root).withdraw("b")
    DeliveredWarehouse(spark, root).withdraw("b")
    after = DeliveredWarehouse(spark, root)
    check(after, raw.filter("source_file <> 'b'"))
    assert after.clean.folders["2024-03"] != kept
    runs = len(after.raw.runs)
    after.withdraw("b")
    after.withdraw("never came")
    assert len(after.raw.runs) == runs
    folders = dict(after.clean.folders)
    after.withdraw("a")  # touches one month only
    assert {m for m, f in after.clean.folders.items() if folders[m] != f} == {"2024-03"}
    check(after, raw.filter("source_file = 'c'"))


def test_other_deliveries_are_searched_where_they_are_stored(spark):
    warehouse = DeliveredWarehouse(spark, run_dir(spark, "search"))
    raw = spark.createDataFrame(ROWS, [*RAW_SCHEMA.names[:-1]]).withColumn("landed_at", F.lit("2024-03-04").cast("timestamp"))
    warehouse.load(raw.select([F.col(f.name).cast(f.dataType) for f in RAW_SCHEMA.fields]))
    most = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables that are too large to send
    try:
        gone = warehouse.only_from("b", ["2024-03"])
        assert "BroadcastHashJoin" in gone._jdf.queryExecution().executedPlan().toString()
        assert sorted(r["campaign_id"] for r in gone.collect()) == [2, 3, 4]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", most)
