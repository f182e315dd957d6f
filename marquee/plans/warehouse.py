"""Stored warehouse steps and the connected weekly batch run.

Each step stores its output in a ``TableStore`` and later steps read the
stored table back.  Storing the clean table once means the deduplication
shuffle runs once, however many dimensions, facts and marts read it, and it
cuts the lineage that a retried task would otherwise recompute.
"""

from __future__ import annotations

import threading
import time
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.codebooks import CODE_BOOKS, CodeBook
from marquee.operators import cleaning, marts, quality, star
from marquee.schema import FACT_COLUMNS, RAW_DATA_COLUMNS, WIDE_MONTHLY_COLUMNS, WIDE_OUTCOME_COLUMNS
from marquee.sources import files
from marquee.sources.store import TableStore, create_view

FACT = "fact_marketing"
CLEAN = "clean_campaigns"
NULL_PROFILE = "campaign_null_profile"
TIME_PARTITIONED = "time_partitioned_performance"


def run_cleaning(store: TableStore, raw: DataFrame) -> DataFrame:
    """Store the NULL profile of the parsed raw rows and the clean table; return the latter."""
    store.write(NULL_PROFILE, cleaning.null_profile(cleaning.parse_raw(raw)))
    store.write(CLEAN, cleaning.clean_campaigns(raw.select(*RAW_DATA_COLUMNS)))
    return store.read(CLEAN)


def run_quarantine(store: TableStore, raw: DataFrame) -> DataFrame:
    """Store raw rows that break a validation rule, with the rule, and clean and store the others; return the former."""
    good, bad = cleaning.split_quarantine(raw)
    store.write("valid_campaigns", cleaning.clean_campaigns(good.select(*RAW_DATA_COLUMNS)))
    store.write("quarantine", bad.select(*RAW_DATA_COLUMNS, "source_file", "reason"))
    return store.read("quarantine")


def store_fact(store: TableStore, fact: DataFrame) -> DataFrame:
    """Store the fact partitioned by month of date; return it with its documented columns."""
    store.write(FACT, fact.withColumn("month_date", star.month_start("date")),
                partition_by="month_date", tie_breaker="campaign_id")
    return read_fact(store)


def read_fact(store: TableStore) -> DataFrame:
    return store.read(FACT).select(*FACT_COLUMNS)


def run_star_schema(store: TableStore, raw: DataFrame) -> dict[str, DataFrame]:
    """Clean, then store six dimensions and the fact, each replaced in full."""
    return star_of(store, run_cleaning(store, raw))


def star_of(store: TableStore, clean: DataFrame) -> dict[str, DataFrame]:
    """Store the six dimensions and the fact of the clean rows."""
    store.write("campaign_labels", star.distinct_labels(clean))
    labels = store.read("campaign_labels")
    out = {}
    for name, book in CODE_BOOKS.items():
        store.write(name, star.dimension_of_labels(labels, book))
        out[name] = store.read(name)
    out[FACT] = store_fact(store, star.fact_marketing(clean))
    return out


def store_time_partitioned(store: TableStore, wide_outcome: DataFrame) -> DataFrame:
    """Store wide outcome rows by month_date; return the stored rows."""
    store.write(TIME_PARTITIONED, star.time_partitioned(wide_outcome),
                partition_by="month_date", tie_breaker="campaign_id")
    return read_time_partitioned(store)


def read_time_partitioned(store: TableStore) -> DataFrame:
    df = store.read(TIME_PARTITIONED)
    cols = [c for c in df.columns if c != "month_date"]
    return df.select(*cols, F.col("month_date").cast("date").alias("month_date"))


def read_month(store: TableStore, month: str) -> DataFrame:
    """Rows of one month.  The filter is on the partition column, so the scan
    lists and reads only that month's folder (``PartitionFilters`` in the plan)."""
    return read_time_partitioned(store).filter(F.col("month_date") == F.lit(month).cast("date"))


def create_wide_view(spark: SparkSession, name: str, books: tuple[CodeBook, ...], columns: list[str]) -> DataFrame:
    """A catalog view on the published fact with the labels of the published dimensions in place of their ids."""
    labels = {book.label_column: f"`{book.table}`.`{book.label_column}`" for book in books}
    selected = ", ".join(labels.get(c, f"`{FACT}`.`{c}`") for c in columns)
    joins = " ".join(f"LEFT JOIN `{b.table}` ON `{FACT}`.`{b.id_column}` = `{b.table}`.`{b.id_column}`" for b in books)
    return create_view(spark, name, f"SELECT {selected} FROM `{FACT}` {joins}")


@contextmanager
def exclusive_run(spark: SparkSession, root: str, lease: float = 120.0):
    """Let one run at a time work on the tables under ``root``.

    Runs are numbered by marker files.  Creating one is atomic on Hadoop file systems, so of two
    runs that start together one is refused.  A run renews its marker while it lives and marks its
    end, also when it fails; a killed run stops renewing and gives way after ``lease`` seconds.
    """
    folder = f"{root.rstrip('/')}/_runs"
    markers = files.listing(spark, folder)
    numbers = sorted(int(name) for name in markers if name.isdigit())
    last = numbers[-1] if numbers else 0
    if last and f"{last:08d}.done" not in markers and time.time() - markers[f"{last:08d}"] < lease:
        raise RuntimeError(f"run {last} is still working on {root}")
    own = f"{folder}/{last + 1:08d}"
    if not files.create(spark, own):
        raise RuntimeError(f"run {last + 1} has just started on {root}")
    ended = threading.Event()

    def renew() -> None:
        while not ended.wait(lease / 6):
            files.touch(spark, own)

    threading.Thread(target=renew, daemon=True).start()
    try:
        yield last + 1
    finally:
        ended.set()
        files.create(spark, f"{own}.done")


def run_batch(spark: SparkSession, raw: DataFrame, root: str) -> dict[str, DataFrame]:
    """The weekly batch: land raw rows, clean, build the star, write marts and checks.

    Every stored table is published in the catalog under its own name once all of them are
    complete, together with the views ``wide_outcome`` and ``wide_monthly``; the tables are also
    returned, read back.  A failed run leaves earlier committed versions and published names
    untouched, and a retry over the same input gives the same tables again.
    """
    store = TableStore(spark, root)
    with exclusive_run(spark, root):
        store.write("raw_campaigns", raw)
        out = run_star_schema(store, store.read("raw_campaigns"))
        dims = {name: out[name] for name in CODE_BOOKS}
        fact = out[FACT]
        outcome = store_time_partitioned(store, star.wide_outcome(fact, dims))
        monthly = star.wide_monthly(fact)
        for name, mart in marts.OUTCOME_MARTS.items():
            store.write(name, mart(outcome))
        store.write("time_based_insights", marts.time_based_insights(outcome))
        for name, mart in marts.MONTHLY_MARTS.items():
            store.write(name, mart(monthly))
        store.write("quality_report", quality.quality_report(fact, dims))
        names = (["raw_campaigns", CLEAN, NULL_PROFILE, FACT, TIME_PARTITIONED, "quality_report",
                  "time_based_insights"] + list(CODE_BOOKS) + list(marts.OUTCOME_MARTS)
                 + list(marts.MONTHLY_MARTS))
        store.publish(*names)
        create_wide_view(spark, "wide_outcome", star.OUTCOME_BOOKS, WIDE_OUTCOME_COLUMNS)
        create_wide_view(spark, "wide_monthly", star.MONTHLY_BOOKS, WIDE_MONTHLY_COLUMNS)
        return {name: store.read(name) for name in names}


def publish_catalog(spark: SparkSession, raw: DataFrame, root: str, reports: dict[str, str]) -> DataFrame:
    """Store the warehouse of ``raw``, publish its tables and define ``reports`` as views on them.

    A report is a SELECT over the views ``wide_outcome`` and ``wide_monthly``, which name the published tables; it is
    worked out whenever it is read, so it follows the tables when they are rebuilt.  Returns ``object_name``,
    ``object_type`` (``table`` for what is stored) and ``rows`` of each, as read by name.
    """
    store = TableStore(spark, root)
    with exclusive_run(spark, root):
        run_cleaning(store, raw)
        store.publish(CLEAN, NULL_PROFILE)
        dims = star_of(store, spark.table(CLEAN))
        store_time_partitioned(store, star.wide_outcome(dims[FACT], dims))
        store.publish(*dims, TIME_PARTITIONED)
        create_wide_view(spark, "wide_outcome", star.OUTCOME_BOOKS, WIDE_OUTCOME_COLUMNS)
        create_wide_view(spark, "wide_monthly", star.MONTHLY_BOOKS, WIDE_MONTHLY_COLUMNS)
        for name, select in reports.items():
            create_view(spark, name, select)
    objects = [(name, "table") for name in (CLEAN, FACT, TIME_PARTITIONED, *CODE_BOOKS)] + [(name, "view") for name in reports]
    return spark.sql(" UNION ALL ".join(
        f"SELECT '{name}' AS object_name, '{kind}' AS object_type, count(*) AS rows FROM `{name}`" for name, kind in objects))
