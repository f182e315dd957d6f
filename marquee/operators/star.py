"""The star schema: six label dimensions, the campaign fact and two wide views.

Every id is a function of its clean label (its position in a code book), so
the fact is built by a constant-map lookup per label instead of six joins
against the dimensions: one narrow projection over the clean table.

The wide views turn ids back into labels.  Over stored tables they join the
stored dimensions; the join side is the dimension restricted to non-NULL ids,
which holds at most one row per code-book entry, so broadcasting it is safe
at any data size.  Without stored dimensions the same labels come from the
code books directly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.codebooks import (
    CAMPAIGN, CHANNEL, CODE_BOOKS, COMPANY, CUSTOMER_SEGMENT, LANGUAGE, TARGET_AUDIENCE, CodeBook,
)
from marquee.schema import FACT_COLUMNS, WIDE_MONTHLY_COLUMNS, WIDE_OUTCOME_COLUMNS

# Labels each wide view restores, in join order.
OUTCOME_BOOKS = (CAMPAIGN, COMPANY, TARGET_AUDIENCE, CHANNEL, LANGUAGE, CUSTOMER_SEGMENT)
MONTHLY_BOOKS = (COMPANY, TARGET_AUDIENCE, CHANNEL, LANGUAGE, CUSTOMER_SEGMENT)


def month_start(date: Column | str) -> Column:
    """First day of the month of a date; NULL for NULL."""
    return F.trunc(F.col(date) if isinstance(date, str) else date, "month")


def build_dimension(clean: DataFrame, book: CodeBook) -> DataFrame:
    """Distinct clean labels of one column with their ids, ordered by id.

    A label seen in the data and in the code book gets its position and the
    code book's spelling; an unknown label keeps its clean text and a NULL
    id; a NULL label is one row of NULLs.  Entries never seen are absent.
    The distinct runs as a partial aggregate per task, so only the few
    distinct labels of each task are shuffled.
    """
    labels = clean.select(F.col(book.clean_column).alias("_label")).distinct()
    return (labels
            .select(book.encode(F.col("_label")).alias(book.id_column),
                    book.display(F.col("_label")).alias(book.label_column))
            .orderBy(F.col(book.id_column).asc_nulls_last(), F.col(book.label_column).asc_nulls_last()))


def distinct_labels(clean: DataFrame) -> DataFrame:
    """Each distinct label of the six label columns as (clean_column, label), found in one pass."""
    pairs = F.array(*[F.struct(F.lit(b.clean_column).alias("clean_column"), F.col(b.clean_column).alias("label"))
                      for b in CODE_BOOKS.values()])
    return clean.select(F.explode(pairs).alias("p")).select("p.*").distinct()


def dimension_of_labels(labels: DataFrame, book: CodeBook) -> DataFrame:
    """``build_dimension`` from the rows of ``distinct_labels``."""
    own = labels.filter(F.col("clean_column") == book.clean_column)
    return build_dimension(own.select(F.col("label").alias(book.clean_column)), book)


def build_dimensions(clean: DataFrame) -> dict[str, DataFrame]:
    """All six dimensions, keyed by table name."""
    return {name: build_dimension(clean, book) for name, book in CODE_BOOKS.items()}


def fact_marketing(clean: DataFrame) -> DataFrame:
    """One fact row per clean row, labels replaced by code-book ids.

    Unknown and NULL labels give NULL ids and the row is kept; repeated
    campaign ids stay.  Gender and age group are not carried.
    """
    ids = {book.id_column: book.encode(F.col(book.clean_column)) for book in CODE_BOOKS.values()}
    return clean.select(*[ids[name].alias(name) if name in ids else F.col(name)
                          for name in FACT_COLUMNS])


def _decode_all(fact: DataFrame, books: tuple[CodeBook, ...], columns: list[str]) -> DataFrame:
    labels = {book.label_column: book.decode(F.col(book.id_column)) for book in books}
    return fact.select(*[labels[name].alias(name) if name in labels else F.col(name)
                         for name in columns])


def _join_all(fact: DataFrame, dims: dict[str, DataFrame], books: tuple[CodeBook, ...],
              columns: list[str]) -> DataFrame:
    out = fact
    for book in books:
        # Rows with a non-NULL id: at most len(book.labels) of them, whatever the data size.
        dim = (dims[book.table]
               .filter(F.col(book.id_column).isNotNull())
               .select(F.col(book.id_column).alias("_dim_id"), F.col(book.label_column)))
        out = (out.join(F.broadcast(dim), out[book.id_column] == dim["_dim_id"], "left")
               .drop("_dim_id"))
    return out.select(*columns)


def wide_outcome(fact: DataFrame, dims: dict[str, DataFrame] | None = None) -> DataFrame:
    """Fact rows with all six ids turned back into labels; no location.

    A NULL id matches nothing and gives a NULL label, so unknown labels of
    the clean data become NULL here.
    """
    if dims is None:
        return _decode_all(fact, OUTCOME_BOOKS, WIDE_OUTCOME_COLUMNS)
    return _join_all(fact, dims, OUTCOME_BOOKS, WIDE_OUTCOME_COLUMNS)


def wide_monthly(fact: DataFrame, dims: dict[str, DataFrame] | None = None) -> DataFrame:
    """Fact rows with five ids turned into labels and the location kept; no campaign type."""
    if dims is None:
        return _decode_all(fact, MONTHLY_BOOKS, WIDE_MONTHLY_COLUMNS)
    return _join_all(fact, dims, MONTHLY_BOOKS, WIDE_MONTHLY_COLUMNS)


def time_partitioned(wide: DataFrame) -> DataFrame:
    """Wide outcome rows with ``month_date``, the key they are stored by."""
    return wide.withColumn("month_date", month_start("date"))
