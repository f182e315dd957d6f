"""Quality-check queries over the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.codebooks import CHANNELS, CODE_BOOKS
from marquee.jobs.sqlparts import MONTH, WITH_WIDE_OUTCOME, with_dimensions
from marquee.jobs.warehouse import clean, wide_outcome_view
from marquee.operators import quality, star
from marquee.operators.quality import FACT_KEYS
from marquee.plans import warehouse as plan
from marquee.session import run_dir
from marquee.sources import tables
from marquee.sources.store import TableStore

# Key columns of the fact that no row may leave empty.
FACT_KEY_COLUMNS = ["campaign_id", "campaign_type_id", "company_id", "audience_id", "channel_id",
                    "language_id", "customer_segment_id", "date"]


def _fact(spark: SparkSession, base_dir: str) -> DataFrame:
    return star.fact_marketing(clean(spark, base_dir))


def check_not_null_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fact rows whose channel_id is NULL."""
    return quality.check_not_null(_fact(spark, base_dir), "channel_id")


def check_unique_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Campaign ids held by two or more fact rows."""
    return quality.check_unique(_fact(spark, base_dir), "campaign_id")


def check_accepted_values_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Channel labels of the channel dimension outside the six accepted channels."""
    dim = star.build_dimension(clean(spark, base_dir), CODE_BOOKS["dim_channel"])
    return quality.check_accepted_values(dim, "channel_type", list(CHANNELS))


def check_relationships_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fact ids with no matching dimension row, for all six ids."""
    stored = TableStore(spark, run_dir(spark, "check_relationships"))
    cleaned = plan.run_cleaning(stored, tables.campaign_raw(spark, base_dir))
    fact = star.fact_marketing(cleaned)
    return quality.missing_keys(fact, star.build_dimensions(cleaned))


def check_unique_combination_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """(campaign_id, date) pairs held by two or more month-partitioned outcome rows."""
    return quality.check_unique_combination(
        star.time_partitioned(wide_outcome_view(spark, base_dir)), ["campaign_id", "date"])


def check_not_null_columns_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fact rows with a NULL in any of the eight key columns."""
    return quality.check_not_null_columns(_fact(spark, base_dir), FACT_KEY_COLUMNS)


def quality_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """All 39 star-schema checks with their failure counts, stored as a table."""
    store = TableStore(spark, run_dir(spark, "quality_report"))
    star_tables = plan.run_star_schema(store, tables.campaign_raw(spark, base_dir))
    fact = star_tables.pop(plan.FACT)
    store.write("quality_report", quality.quality_report(fact, star_tables))
    return store.read("quality_report")


CHECK_NOT_NULL_SQL = f"{with_dimensions()} SELECT * FROM fact WHERE channel_id IS NULL"
CHECK_UNIQUE_SQL = (f"{with_dimensions()} SELECT campaign_id, CAST(count(*) AS BIGINT) AS n FROM fact "
                    f"WHERE campaign_id IS NOT NULL GROUP BY campaign_id HAVING count(*) > 1")
CHECK_ACCEPTED_VALUES_SQL = (
    f"{with_dimensions()} SELECT channel_type, CAST(count(*) AS BIGINT) AS n FROM dim_channel "
    f"WHERE channel_type IS NOT NULL AND channel_type NOT IN "
    f"({', '.join(repr(c) for c in CHANNELS)}) GROUP BY channel_type")
CHECK_RELATIONSHIPS_SQL = with_dimensions() + " " + " UNION ALL ".join(
    f"SELECT '{col}' AS column_name, CAST(f.{col} AS INTEGER) AS value, CAST(count(*) AS BIGINT) AS n "
    f"FROM fact f WHERE f.{col} IS NOT NULL AND f.{col} NOT IN "
    f"(SELECT {col} FROM {table} WHERE {col} IS NOT NULL) GROUP BY f.{col}"
    for col, table in FACT_KEYS.items())
CHECK_UNIQUE_COMBINATION_SQL = (
    f"{WITH_WIDE_OUTCOME} SELECT campaign_id, date, CAST(count(*) AS BIGINT) AS n FROM "
    f"(SELECT *, {MONTH} AS month_date FROM wide_outcome) AS t GROUP BY campaign_id, date "
    f"HAVING count(*) > 1")
CHECK_NOT_NULL_COLUMNS_SQL = (
    f"{with_dimensions()} SELECT * FROM fact WHERE "
    + " OR ".join(f"{c} IS NULL" for c in FACT_KEY_COLUMNS))


def _quality_report_sql() -> str:
    parts = []
    for rule in quality.star_rules():
        t, c = rule.table, rule.column
        head = f"SELECT '{t}' AS table_name, '{c}' AS column_name, '{rule.check}' AS check_name, "
        if rule.check == "not_null":
            parts.append(head + f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS failures FROM {t}")
        elif rule.check == "unique":
            parts.append(head + f"CAST(count(*) AS BIGINT) AS failures FROM "
                         f"(SELECT {c} FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1) AS u")
        elif rule.check == "accepted_values":
            labels = ", ".join("'" + v.replace("'", "''") + "'" for v in CODE_BOOKS[t].labels)
            parts.append(head + f"CAST(count(DISTINCT {c}) AS BIGINT) AS failures FROM {t} "
                         f"WHERE {c} IS NOT NULL AND {c} NOT IN ({labels})")
        else:
            dim = FACT_KEYS[c]
            parts.append(head + f"CAST(count(*) AS BIGINT) AS failures FROM {t} WHERE {c} IS NOT NULL "
                         f"AND {c} NOT IN (SELECT {c} FROM {dim} WHERE {c} IS NOT NULL)")
    return (with_dimensions() + ", fact_marketing AS (SELECT * FROM fact) "
            + " UNION ALL ".join(parts))


QUALITY_REPORT_SQL = _quality_report_sql()
