"""Delivery by delivery: single landings, and jobs that stop between storing data and logging it."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from marquee.jobs import pipeline
from marquee.operators import cleaning
from marquee.plans import deliveries as D
from marquee.session import run_dir
from marquee.schema import CLEAN_COLUMNS, RAW_DATA_COLUMNS
from marquee.sources import tables
from marquee.sources.store import TableStore
from marquee.streaming import queries


@pytest.fixture(scope="module")
def some(spark, small_dir):
    """A folder with the rows of the first eight deliveries."""
    raw = tables.campaign_raw(spark, small_dir)
    names = [r[0] for r in raw.select("source_file").distinct().orderBy("source_file").limit(8).collect()]
    folder = run_dir(spark, "deliveries")
    rows = raw.filter(F.col("source_file").isin(names))
    # Made-up corrections: the second delivery changes campaigns of the first, the third takes it back.
    first = rows.filter(F.col("source_file") == names[0])
    for name, more in ((names[1], 1), (names[2], 0)):
        landed = rows.filter(F.col("source_file") == name).agg(F.max("landed_at")).first()[0]
        again = first.withColumn("Clicks", F.col("Clicks") + more).withColumn("source_file", F.lit(name)).withColumn("landed_at", F.lit(landed))
        rows = rows.unionByName(again)
    rows.write.parquet(f"{folder}/campaign_raw.parquet")
    return folder


def test_each_delivery_lands_on_its_own(spark, some):
    shown = {r["source_file"]: r["rows"] for r in pipeline.refresh_external_table_job(spark, some).collect()}
    expected = {r["source_file"]: r["count"] for r in tables.campaign_raw(spark, some).groupBy("source_file").count().collect()}
    assert shown == expected and len(shown) == 8


def test_landing_a_delivery_again_replaces_it(spark, some):
    raw, folder = tables.campaign_raw(spark, some), run_dir(spark, "again")
    table = f"landed_{uuid.uuid4().hex[:8]}"
    D.create_delivery_table(spark, table, f"{folder}/table")
    assert D.land_delivery(spark, raw.limit(5), "it's.csv", table, f"{folder}/table") == 5
    assert D.land_delivery(spark, raw.limit(3), "b.csv", table, f"{folder}/table") == 3
    assert D.land_delivery(spark, raw.limit(7), "it's.csv", table, f"{folder}/table") == 7
    assert spark.table(table).count() == 10


def test_texts_with_line_breaks_land_unchanged(spark, tmp_path):
    """Made-up campaigns whose texts break off in the middle of a line."""
    header = ",".join(RAW_DATA_COLUMNS)
    for i in range(3):
        (tmp_path / f"{i}.csv").write_bytes(f'{header}\n{i},"a\nb","c\r\nd"," e ",,,,"$1,000",,,,,,,,\n{i},x,,,,,,,,,,,,,,\n'.encode())
    store = TableStore(spark, run_dir(spark, "breaks"))
    got = D.land_campaign_csv(spark, str(tmp_path), "breaks.csv", store).filter("Campaign_Type IS NOT NULL")
    assert {tuple(r)[1:4] for r in got.collect()} == {("a\nb", "c\r\nd", " e ")} and got.count() == 3
    with pytest.raises(ValueError, match="must be a .csv"):
        D.land_campaign_csv(spark, str(tmp_path), "breaks.txt", store)


def expected_tables(raw):
    return {D.IncrementalCleaner: lambda: cleaning.clean_campaigns(raw.select(*RAW_DATA_COLUMNS)).select(*CLEAN_COLUMNS),
            D.CurrentTable: lambda: D.latest_per_campaign(raw),
            D.History: lambda: D.history_versions(raw)}


def test_a_run_rewrites_only_the_buckets_it_touches(spark, some):
    raw = tables.campaign_raw(spark, some)
    table = D.CurrentTable(spark, run_dir(spark, "buckets"), 16)
    table.run(raw, 3)
    before = dict(table.table.folders)
    one = raw.filter("source_file = 'campaigns_20190107.csv'").limit(1).withColumn("landed_at", F.expr("landed_at + INTERVAL 9 YEARS"))
    table.apply("a single late row", one)
    assert sum(table.table.folders[k] != before.get(k) for k in table.table.folders) == 1


@pytest.mark.parametrize("job", [D.History, D.CurrentTable, D.IncrementalCleaner])
def test_a_delivery_leaves_stored_rows_where_they_are(spark, some, job):
    raw = tables.campaign_raw(spark, some)
    table = job(spark, run_dir(spark, "added"), 2)
    table.run(raw, 2)
    before = dict(table.table.folders)
    table.run(raw, 1)
    assert before and all(table.table.folders[part][:len(folders)] == folders for part, folders in before.items())
    assert table.table.folders != before


@pytest.mark.parametrize("job", [D.History, D.CurrentTable])
def test_merging_moves_only_changed_campaigns(spark, some, job, monkeypatch):
    raw = tables.campaign_raw(spark, some)
    table, moved = job(spark, run_dir(spark, "merged"), 2), []
    table.run(raw, 3)
    table.merge()
    before, newest = table.result().count(), table.newest
    late = raw.filter("source_file = 'campaigns_20190107.csv'").limit(1).withColumn("landed_at", F.expr("landed_at + INTERVAL 9 YEARS")).cache()
    table.apply("a single late row", late.withColumn("Clicks", F.col("Clicks") + 5))
    monkeypatch.setattr(table, "newest", lambda rows: moved.append(rows.select("Campaign_ID").distinct().collect()) or newest(rows))
    table.merge()
    assert moved == [late.select("Campaign_ID").collect()]
    assert table.result().count() == before + (job is D.History)
    assert all(len(folders) == 1 for folders in table.table.folders.values())


@pytest.mark.parametrize("job", [D.History, D.CurrentTable, D.IncrementalCleaner])
def test_tasks_that_fill_a_table_grow_in_number_with_its_buckets(spark, some, job):
    rows = job(spark, run_dir(spark, "filled"), 16).changes(tables.campaign_raw(spark, some))
    assert rows.rdd.getNumPartitions() >= 16


@pytest.mark.parametrize("name, job", [("campaign_upsert_latest", D.CurrentTable), ("campaign_history_versions", D.History),
                                       ("incremental_clean_by_delivery", D.IncrementalCleaner)])
def test_queries_take_in_every_delivery(spark, some, name, job, monkeypatch):
    monkeypatch.setattr(pipeline, "SINGLE_DELIVERIES", 4)
    monkeypatch.setattr(pipeline, "DELIVERIES_PER_START", 3)
    got = getattr(pipeline, f"{name}_job")(spark, some)
    expected = expected_tables(tables.campaign_raw(spark, some))[job]()
    assert got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()


def test_every_message_of_a_closed_window_counts_as_dropped(spark):
    rows = [(0, 0, "10:10"), (0, 1, "12:00"), (0, 2, "10:50"), (0, 3, "10:55"), (0, 4, "11:05"),  # 10:00 to 11:00 is closed
            (1, 70, "10:20"), (1, 71, "11:59"), (1, 72, "10:30")]  # still open
    messages = spark.createDataFrame(rows, "partition int, offset long, t string").selectExpr(
        "partition", "offset", "struct(1L AS Campaign_ID) AS key", "timestamp('2024-01-01 ' || t) AS timestamp")
    got = queries.watermark_drops(messages).orderBy("window_start").collect()
    assert [(r["window_start"].hour, r["messages"], r["dropped"]) for r in got] == [(10, 5, 2), (11, 2, 0), (12, 1, 0)]
