"""Audits of the raw deliveries: repeats, conflicting ids, lateness, label spellings.

Rows are compared on the 16 data columns.  Spark's grouping treats NULL as
equal to NULL and normalises NaN, so grouping and window partitioning on the
columns themselves give the "NULL equals NULL, NaN equals NaN" comparison.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions import parsing as P
from marquee.functions.codebooks import CODE_BOOKS
from marquee.operators.cleaning import LABEL_COLUMNS, clean_columns, filter_non_negative
from marquee.operators.star import month_start
from marquee.schema import CLEAN_COLUMNS, RAW_DATA_COLUMNS


def record(columns: list[str] = RAW_DATA_COLUMNS) -> Column:
    """The data columns as one struct value, for whole-record comparisons."""
    return F.struct(*[F.col(c) for c in columns])


def duplicate_report(raw: DataFrame) -> DataFrame:
    """Per delivered file: rows, distinct rows, repeats inside it, and rows seen in an earlier file.

    A file lands at the earliest ``landed_at`` of its rows.  Each file is
    reduced to its distinct records (a partial aggregate per task), each
    record learns the earliest landing of any file holding it through a
    window partitioned by the record itself, and a file's record was seen
    before when that landing is earlier than the file's own.  The per-file
    table has one row per delivery, so joining it is a broadcast.
    """
    files = raw.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"),
                                          F.min("landed_at").alias("file_landed"))
    distinct = (raw.select("source_file", *RAW_DATA_COLUMNS).distinct()
                .join(F.broadcast(files.select("source_file", "file_landed")), "source_file"))
    first_seen = F.min("file_landed").over(Window.partitionBy(*RAW_DATA_COLUMNS))
    per_file = (distinct.withColumn("first_landed", first_seen)
                .groupBy("source_file")
                .agg(F.count(F.lit(1)).alias("distinct_rows"),
                     F.count_if(F.col("first_landed") < F.col("file_landed")).alias("seen_before")))
    return (files.join(per_file, "source_file")
            .select("source_file", F.col("rows").cast("bigint"),
                    F.col("distinct_rows").cast("bigint"),
                    (F.col("rows") - F.col("distinct_rows")).cast("bigint").alias("repeats_in_file"),
                    F.col("seen_before").cast("bigint")))


def id_conflicts(raw: DataFrame) -> DataFrame:
    """Campaign ids delivered with two or more distinct records."""
    return (raw.groupBy("Campaign_ID")
            .agg(F.count_distinct(record()).cast("bigint").alias("versions"),
                 F.count(F.lit(1)).cast("bigint").alias("rows"),
                 F.min("landed_at").alias("first_landed"),
                 F.max("landed_at").alias("last_landed"))
            .filter(F.col("versions") >= 2))


def late_delivery_report(raw: DataFrame, days: int = 7) -> DataFrame:
    """Per delivered file: rows, rows with a valid date, rows dated over a week before delivery."""
    delivery_day = F.to_date(F.col("landed_at"))
    date = P.parse_date(F.col("Date"))
    lag = F.datediff(delivery_day, date)
    return (raw.groupBy("source_file")
            .agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
                 F.count(date).cast("bigint").alias("dated_rows"),
                 F.count_if(lag > days).cast("bigint").alias("late_rows"),
                 F.max(lag).cast("int").alias("max_lag_days")))


def label_variants(raw: DataFrame, columns: list[str] = LABEL_COLUMNS) -> DataFrame:
    """Every non-NULL raw spelling of each label column with its clean form and row count.

    The columns are unpivoted into (column_name, raw_label) pairs and counted
    in one aggregate; the clean form is a function of the raw label alone.
    """
    pairs = raw.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_label")) for c in columns
    ])).alias("p")).select("p.*").filter(F.col("raw_label").isNotNull())
    return (pairs.groupBy("column_name", "raw_label")
            .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
            .select("column_name", "raw_label", P.normalize_label("raw_label").alias("clean_label"),
                    "rows"))


def unknown_labels(clean: DataFrame) -> DataFrame:
    """Clean labels that match no code-book entry, per labelled column, with row counts."""
    parts = [clean.select(F.lit(book.clean_column).alias("column_name"),
                          F.col(book.clean_column).alias("label"),
                          book.encode(F.col(book.clean_column)).alias("_id"))
             for book in CODE_BOOKS.values()]
    unioned = reduce(DataFrame.unionByName, parts)
    return (unioned.filter(F.col("label").isNotNull() & F.col("_id").isNull())
            .groupBy("column_name", "label").agg(F.count(F.lit(1)).cast("bigint").alias("rows")))


def clean_arrivals(raw: DataFrame) -> DataFrame:
    """Each distinct clean row with ``delivery_day``, the first day on which a raw row brought it."""
    kept = filter_non_negative(raw)
    rows = kept.select(*clean_columns(kept), F.to_date(kept["landed_at"]).alias("delivery_day"))
    return rows.groupBy(*CLEAN_COLUMNS).agg(F.min("delivery_day").alias("delivery_day"))


def month_completeness(raw: DataFrame) -> DataFrame:
    """Per month and delivery day: what arrived that day, and the month's figures as they then stood.

    Every campaign counts on the first day that brought a row of it for the month, so distinct
    campaigns add up like rows and clicks do.  Running sums go over one row for each month and day, never over
    the campaigns.  Rows without a date form a month of their own.
    """
    per_campaign = (clean_arrivals(raw).withColumn("month_date", month_start("date"))
                    .groupBy("month_date", "campaign_id", "delivery_day")
                    .agg(F.count(F.lit(1)).alias("n"), F.sum("clicks").alias("c")))
    first_day = F.min("delivery_day").over(Window.partitionBy("month_date", "campaign_id"))
    per_day = (per_campaign.withColumn("is_new", F.col("delivery_day") == first_day)
               .groupBy("month_date", "delivery_day")
               .agg(F.sum("n").alias("new_rows"), F.sum("c").alias("new_clicks"),
                    F.count_if("is_new").alias("new_campaigns")))
    month = Window.partitionBy("month_date")
    so_far = month.orderBy("delivery_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    all_clicks = F.sum("new_clicks").over(month)
    return per_day.select(
        "month_date", "delivery_day", "new_rows", "new_clicks",
        F.sum("new_rows").over(so_far).alias("rows_so_far"), F.sum("new_clicks").over(so_far).alias("clicks_so_far"),
        F.sum("new_campaigns").over(so_far).alias("campaigns_so_far"),
        F.when(all_clicks != 0, F.sum("new_clicks").over(so_far) / all_clicks).alias("clicks_share"))


def delivery_drift(raw: DataFrame, columns: list[str] = LABEL_COLUMNS) -> DataFrame:
    """Per delivery day and label column: how far the day's mix of labels is from that of all earlier days.

    ``drift`` is half the sum of the absolute differences in share, which is 1 less the sum of
    each label's smaller share.  Labels missing on the day add nothing to that sum, so a day is compared with the
    running counts of its own labels only.  Shares are compared as whole numbers, over a common denominator,
    so an equal mix gives exactly 0.  The first day has no drift, and all its labels are new.
    """
    rows = raw.select(F.to_date("landed_at").alias("delivery_day"), *columns)
    labels = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), P.normalize_label(F.col(c)).alias("label"))
                                 for c in columns])).alias("pair")
    counts = (rows.select("delivery_day", labels).groupBy("delivery_day", "pair.column_name", "pair.label")
              .agg(F.count(F.lit(1)).alias("n")))
    known = F.sum("n").over(Window.partitionBy("column_name", "label").orderBy("delivery_day")
                            .rowsBetween(Window.unboundedPreceding, -1))
    # One row for each delivery day, so small enough for one task and for a broadcast.
    days = rows.groupBy("delivery_day").agg(F.count(F.lit(1)).alias("rows"))
    before = F.sum("rows").over(Window.orderBy("delivery_day").rowsBetween(Window.unboundedPreceding, -1))
    days = days.withColumn("rows_before", before)

    def exact(column: str) -> Column:
        return F.col(column).cast("decimal(19,0)")

    compared = counts.withColumn("known", known).join(F.broadcast(days), "delivery_day")
    shared = F.sum(F.least(exact("n") * exact("rows_before"), F.coalesce(exact("known"), F.lit(0)) * exact("rows")))
    whole = exact("rows") * exact("rows_before")
    return (compared.groupBy("delivery_day", "column_name", "rows", "rows_before")
            .agg(F.count_if(F.col("known").isNull()).alias("new_labels"), shared.alias("shared"))
            .select("delivery_day", "column_name", "rows", "new_labels",
                    ((whole - F.col("shared")).cast("double") / whole.cast("double")).alias("drift")))
