"""Data-quality checks over any table.

A check returns the rows (or values) that break its rule and passes when it
returns nothing.  ``quality_report`` runs the full star-schema rule set and
counts failures per rule with one aggregate per table: every row rule of a
table is one conditional count in the same pass over that table.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.codebooks import CODE_BOOKS


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL, all columns, repeats kept."""
    return df.filter(F.col(column).isNull())


def check_not_null_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows with a NULL in at least one of ``columns``."""
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])
    return df.filter(any_null)


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` held by two or more rows, with their count ``n``.

    A partial count per task, then a shuffle of (value, count) pairs: a value
    repeated many times costs one row per task, not one per copy.
    """
    return (df.filter(F.col(column).isNotNull())
            .groupBy(column).agg(F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") > 1))


def check_unique_combination(df: DataFrame, columns: list[str]) -> DataFrame:
    """Combinations of ``columns`` held by two or more rows; NULL groups with NULL."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)


def check_accepted_values(df: DataFrame, column: str, values: list[str]) -> DataFrame:
    """Distinct non-NULL values outside ``values`` (exact comparison), with row counts."""
    c = F.col(column)
    return (df.filter(c.isNotNull() & ~c.isin(list(values)))
            .groupBy(column).agg(F.count(F.lit(1)).alias("n")))


def check_relationships(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Distinct non-NULL ``column`` values with no equal ``field`` in ``parent``, with row counts.

    The child is first reduced to (value, count), so the anti join sees one
    row per distinct key; the parent's key set is deduplicated too.
    """
    keys = (child.filter(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n")))
    parent_keys = parent.select(F.col(field).alias("value")).filter(F.col("value").isNotNull()).distinct()
    return keys.join(parent_keys, "value", "left_anti")


@dataclass(frozen=True)
class Rule:
    table: str
    column: str
    check: str


# Fact id columns paired with the dimension that defines them.
FACT_KEYS = {
    "campaign_type_id": "dim_campaign",
    "company_id": "dim_company",
    "audience_id": "dim_target_audience",
    "channel_id": "dim_channel",
    "language_id": "dim_language",
    "customer_segment_id": "dim_customer_segment",
}


def star_rules() -> list[Rule]:
    """The 39 star-schema rules: 20 not_null, 7 unique, 6 relationships, 6 accepted_values."""
    rules = [Rule("fact_marketing", c, "not_null")
             for c in ["campaign_id", *FACT_KEYS, "date"]]
    for name, book in CODE_BOOKS.items():
        rules += [Rule(name, book.id_column, "not_null"), Rule(name, book.label_column, "not_null")]
    rules.append(Rule("fact_marketing", "campaign_id", "unique"))
    rules += [Rule(name, book.id_column, "unique") for name, book in CODE_BOOKS.items()]
    rules += [Rule("fact_marketing", column, "relationships") for column in FACT_KEYS]
    rules += [Rule(name, book.label_column, "accepted_values") for name, book in CODE_BOOKS.items()]
    return rules


def missing_keys(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Non-NULL ids of the fact without a row in their dimension: ``column_name``, ``value``, ``n`` fact rows.

    All six id columns are counted in one pass over the fact, and one anti join compares the counts.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in FACT_KEYS])
    held = (fact.select(F.explode(pairs).alias("p")).select("p.*").filter("value IS NOT NULL")
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))
    known = reduce(DataFrame.unionByName, [
        dims[table].select(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c, table in FACT_KEYS.items()])
    return held.join(known, ["column_name", "value"], "left_anti")


def quality_report(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Failure count of each star-schema rule, zero failures included.

    not_null: rows with NULL; unique: distinct non-NULL values held twice or
    more; accepted_values: distinct non-NULL labels outside the code book;
    relationships: fact rows whose non-NULL id is absent from the dimension.
    """
    parts: list[DataFrame] = []
    tables = {"fact_marketing": fact, **dims}
    rules = star_rules()
    for table, df in tables.items():
        row_rules = [r for r in rules if r.table == table and r.check == "not_null"]
        counts = df.agg(*[F.count_if(F.col(r.column).isNull()).cast("bigint").alias(f"c{i}")
                          for i, r in enumerate(row_rules)])
        parts.append(counts.select(F.explode(F.array(*[
            F.struct(F.lit(r.table).alias("table_name"), F.lit(r.column).alias("column_name"),
                     F.lit(r.check).alias("check_name"), F.col(f"c{i}").alias("failures"))
            for i, r in enumerate(row_rules)])).alias("r")).select("r.*"))
    for rule in rules:
        df = tables[rule.table]
        if rule.check == "unique":
            failures = check_unique(df, rule.column).agg(F.count(F.lit(1)).cast("bigint").alias("failures"))
        elif rule.check == "accepted_values":
            values = list(CODE_BOOKS[rule.table].labels)
            failures = check_accepted_values(df, rule.column, values).agg(
                F.count(F.lit(1)).cast("bigint").alias("failures"))
        else:
            continue
        parts.append(failures.select(F.lit(rule.table).alias("table_name"),
                                     F.lit(rule.column).alias("column_name"),
                                     F.lit(rule.check).alias("check_name"), "failures"))
    orphans = missing_keys(fact, dims)
    counts = orphans.agg(*[F.coalesce(F.sum(F.when(F.col("column_name") == c, F.col("n"))), F.lit(0)).alias(c)
                           for c in FACT_KEYS])
    parts.append(counts.select(F.explode(F.array(*[
        F.struct(F.lit("fact_marketing").alias("table_name"), F.lit(c).alias("column_name"),
                 F.lit("relationships").alias("check_name"), F.col(c).cast("bigint").alias("failures"))
        for c in FACT_KEYS])).alias("r")).select("r.*"))
    return reduce(DataFrame.unionByName, parts)
