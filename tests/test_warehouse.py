"""Published tables, reruns, the run lock, code-book ids and quality checks on small made-up rows."""

from __future__ import annotations

import pytest

from marquee.functions import codebooks
from marquee.jobs import marts
from marquee.operators import quality, star
from marquee.plans import warehouse as plan
from marquee.session import run_dir
from marquee.sources import files, tables
from marquee.sources.store import TableStore

# Ids that reports and downstream tables rely on.
IDS = {
    "dim_campaign": {"email": 1, "influencer": 2, "display": 3, "social media": 4, "search": 5},
    "dim_channel": {"google ads": 1, "youtube": 2, "facebook": 3, "instagram": 4, "email": 5, "website": 6},
    "dim_company": {"innovate industries": 1, "nexgen systems": 2, "alpha innovations": 3, "datatech solutions": 4,
                    "techcorp": 5},
    "dim_customer_segment": {"health & wellness": 1, "fashionistas": 2, "outdoor adventurers": 3, "foodies": 4,
                             "tech enthusiasts": 5},
    "dim_language": {"spanish": 1, "german": 2, "french": 3, "mandarin": 4, "english": 5},
    "dim_target_audience": {"men 18-24": 1, "women 35-44": 2, "men 25-34": 3, "all ages": 4, "women 25-34": 5},
}


@pytest.mark.parametrize("table", sorted(IDS))
def test_labels_have_their_fixed_ids(spark, table):
    book = codebooks.CODE_BOOKS[table]
    labels = spark.createDataFrame([(label,) for label in [*IDS[table], "unheard of", None]], f"{book.clean_column} string")
    got = {(r[1] or "").lower(): r[0] for r in star.build_dimension(labels, book).collect()}
    assert got == {**IDS[table], "unheard of": None, "": None}


def test_a_batch_run_publishes_its_tables_and_a_rerun_replaces_them(spark, small_dir):
    root, raw = run_dir(spark, "warehouse"), tables.campaign_raw(spark, small_dir)
    stored = plan.run_batch(spark, raw, root)
    assert spark.sql("SELECT * FROM monthly_by_channel").exceptAll(stored["monthly_by_channel"]).isEmpty()
    outcome = star.wide_outcome(stored[plan.FACT])
    assert spark.table("wide_outcome").count() == outcome.count() > 0
    assert spark.table("wide_outcome").exceptAll(outcome).isEmpty()
    assert spark.table("wide_monthly").exceptAll(star.wide_monthly(stored[plan.FACT])).isEmpty()

    few = raw.limit(50)
    again = plan.run_batch(spark, few, root)
    assert spark.table("raw_campaigns").count() == 50
    assert spark.sql("SELECT * FROM fact_marketing").count() == again[plan.FACT].count() <= 50
    assert len(TableStore(spark, root).superseded("fact_marketing")) == 1
    assert tables.read_table(spark, "catalog:default", "raw_campaigns").count() == 50


def test_report_views_follow_rebuilt_tables(spark, small_dir):
    root, raw = run_dir(spark, "catalog"), tables.campaign_raw(spark, small_dir)
    plan.publish_catalog(spark, raw.limit(40), root, marts.REPORT_VIEWS)
    few = spark.table("monthly_by_channel").count()
    store = TableStore(spark, root)
    store.publish(*plan.run_star_schema(store, raw))  # the views are not defined again
    clean = star.wide_monthly(star.fact_marketing(plan.cleaning.clean_campaigns(raw)))
    shown, expected = spark.table("monthly_by_channel"), plan.marts.monthly_by_channel(clean)
    assert shown.columns == expected.columns and shown.count() == expected.count() > few
    assert shown.agg({"total_clicks": "sum"}).first() == expected.agg({"total_clicks": "sum"}).first()


def test_one_run_at_a_time_and_a_killed_run_gives_way(spark):
    root = run_dir(spark, "lock")
    with plan.exclusive_run(spark, root):
        with pytest.raises(RuntimeError, match="still working"), plan.exclusive_run(spark, root):
            pass
    with pytest.raises(ValueError), plan.exclusive_run(spark, root):
        raise ValueError("the run fails")
    files.create(spark, f"{root}/_runs/00000003")  # a run that was killed: no end, never renewed
    with pytest.raises(RuntimeError), plan.exclusive_run(spark, root):
        pass
    with plan.exclusive_run(spark, root, lease=0.0) as number:
        assert number == 4


def test_checks_find_what_breaks_them(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (None, "c"), (None, None)], "id int, t string")
    assert sorted(map(tuple, quality.check_not_null(df, "id").collect()), key=repr) == [(None, "c"), (None, None)]
    assert [tuple(r) for r in quality.check_unique(df, "id").collect()] == [(1, 2)]
    assert [tuple(r) for r in quality.check_unique_combination(df, ["id", "t"]).collect()] == [(1, "a", 2)]
    assert [tuple(r) for r in quality.check_accepted_values(df, "t", ["a", "b"]).collect()] == [("c", 1)]
    parent = spark.createDataFrame([(2,), (None,)], "key int")
    assert [tuple(r) for r in quality.check_relationships(df, "id", parent, "key").collect()] == [(1, 2)]


def test_the_report_counts_rows_without_a_dimension_row(spark, small_dir):
    fact = star.fact_marketing(plan.cleaning.clean_campaigns(tables.campaign_raw(spark, small_dir)))
    labels = star.distinct_labels(plan.cleaning.clean_campaigns(tables.campaign_raw(spark, small_dir)))
    dims = {name: star.dimension_of_labels(labels, book) for name, book in codebooks.CODE_BOOKS.items()}
    dims["dim_channel"] = dims["dim_channel"].filter("channel_id <> 2 OR channel_id IS NULL")
    failures = {r["column_name"]: r["failures"] for r in quality.quality_report(fact, dims).collect()
                if r["check_name"] == "relationships"}
    assert failures.pop("channel_id") == fact.filter("channel_id = 2").count() > 0
    assert set(failures.values()) == {0} and len(failures) == 5
