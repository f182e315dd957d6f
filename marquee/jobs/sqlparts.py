"""Shared pieces of the DuckDB SQL that restates what each query returns.

The queries themselves run on Spark.  These SQL texts are independent
statements of the same results, used by the tests to compare the Spark jobs
against a second engine over the same Parquet tables (registered as views
named ``campaign_raw``, ``campaign_messages`` and ``bank_contacts``).
"""

from __future__ import annotations

from marquee.functions.codebooks import CODE_BOOKS, CodeBook
from marquee.operators.star import MONTHLY_BOOKS, OUTCOME_BOOKS


def _quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def sql_encode(book: CodeBook, column: str) -> str:
    whens = " ".join(f"WHEN {_quote(label.lower())} THEN {i}" for i, label in enumerate(book.labels, 1))
    return f"CAST(CASE {column} {whens} END AS INTEGER)"


def sql_decode(book: CodeBook, column: str) -> str:
    whens = " ".join(f"WHEN {i} THEN {_quote(label)}" for i, label in enumerate(book.labels, 1))
    return f"CASE {column} {whens} END"


def sql_valid_metric(column: str) -> str:
    return f"({column} IS NOT NULL AND NOT isnan({column}) AND {column} >= 0)"


def sql_duration(column: str) -> str:
    text = f"trim(replace({column}, ' days', ''), ' ')"
    return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN TRY_CAST({text} AS INTEGER) END"


def sql_cost(column: str) -> str:
    return f"TRY_CAST(regexp_replace({column}, '[$,]', '', 'g') AS DECIMAL(18,2))"


def sql_date(column: str) -> str:
    return (f"CASE WHEN regexp_full_match({column}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN TRY_CAST({column} AS DATE) END")


def sql_label(column: str) -> str:
    return f"trim(lower({column}), ' ')"


# Raw metric columns whose rows must be present, not NaN and >= 0.
METRICS = ["Conversion_Rate", "ROI", "Clicks", "Impressions", "Engagement_Score"]
VALID_METRICS = " AND ".join(
    sql_valid_metric(f"CAST({m} AS DOUBLE)") for m in METRICS)


def clean_select(source: str, extra: str = "") -> str:
    """SELECT of the 18 clean columns (before deduplication), and of ``extra`` ones, over a raw relation."""
    audience = sql_label("Target_Audience")
    return f"""
SELECT
  CAST(Campaign_ID AS BIGINT) AS campaign_id,
  {sql_label('Company')} AS company,
  {sql_label('Campaign_Type')} AS campaign_type,
  {audience} AS target_audience,
  {sql_duration('Duration')} AS duration,
  {sql_label('Channel_Used')} AS channel_used,
  CASE WHEN CAST(Conversion_Rate AS DOUBLE) > 1 THEN CAST(Conversion_Rate AS DOUBLE) / 100
       ELSE CAST(Conversion_Rate AS DOUBLE) END AS conversion_rate,
  {sql_cost('Acquisition_Cost')} AS acquisition_cost,
  CAST(ROI AS DOUBLE) AS roi,
  {sql_label('Location')} AS location,
  {sql_label('Language')} AS language,
  CAST(Clicks AS BIGINT) AS clicks,
  CAST(Impressions AS BIGINT) AS impressions,
  CAST(Engagement_Score AS INTEGER) AS engagement_score,
  {sql_label('Customer_Segment')} AS customer_segment,
  {sql_date('Date')} AS date,
  CASE WHEN Target_Audience IS NULL THEN NULL
       ELSE CASE lower(regexp_extract({audience}, '\\b(men|women|all)\\b', 1))
            WHEN 'men' THEN 'Men' WHEN 'women' THEN 'Women' WHEN 'all' THEN 'All' ELSE '' END
  END AS gender,
  regexp_extract({audience}, '([0-9]+-[0-9]+)', 1) AS age_group{extra}
FROM {source}
WHERE {VALID_METRICS}"""


CLEAN_CTE = f"clean AS (SELECT DISTINCT * FROM ({clean_select('campaign_raw')}) AS c)"

FACT_SELECT = "SELECT " + ", ".join([
    "campaign_id",
    sql_encode(CODE_BOOKS["dim_campaign"], "campaign_type") + " AS campaign_type_id",
    sql_encode(CODE_BOOKS["dim_company"], "company") + " AS company_id",
    sql_encode(CODE_BOOKS["dim_target_audience"], "target_audience") + " AS audience_id",
    "duration",
    sql_encode(CODE_BOOKS["dim_channel"], "channel_used") + " AS channel_id",
    "conversion_rate", "acquisition_cost", "roi", "location",
    sql_encode(CODE_BOOKS["dim_language"], "language") + " AS language_id",
    "clicks", "impressions", "engagement_score",
    sql_encode(CODE_BOOKS["dim_customer_segment"], "customer_segment") + " AS customer_segment_id",
    "date",
]) + " FROM clean"

FACT_CTE = f"fact AS ({FACT_SELECT})"


def _wide_select(books, columns: list[str]) -> str:
    labels = {b.label_column: f"{sql_decode(b, b.id_column)} AS {b.label_column}" for b in books}
    return "SELECT " + ", ".join(labels.get(c, c) for c in columns) + " FROM fact"


WIDE_OUTCOME_SELECT = _wide_select(OUTCOME_BOOKS, [
    "campaign_id", "campaign_type_name", "company_name", "audience_type", "duration",
    "channel_type", "conversion_rate", "acquisition_cost", "roi", "language_type",
    "clicks", "impressions", "engagement_score", "customer_segment_type", "date"])
WIDE_MONTHLY_SELECT = _wide_select(MONTHLY_BOOKS, [
    "campaign_id", "company_name", "audience_type", "duration", "channel_type",
    "conversion_rate", "acquisition_cost", "roi", "language_type", "clicks",
    "location", "impressions", "engagement_score", "customer_segment_type", "date"])

# CTE chains ending in the wide views; append ``SELECT ... FROM wide_outcome`` etc.
WITH_FACT = f"WITH {CLEAN_CTE}, {FACT_CTE}"
WITH_WIDE_OUTCOME = f"{WITH_FACT}, wide_outcome AS ({WIDE_OUTCOME_SELECT})"
WITH_WIDE_MONTHLY = f"{WITH_FACT}, wide_monthly AS ({WIDE_MONTHLY_SELECT})"
MONTH = "CAST(date_trunc('month', date) AS DATE)"


def dimension_select(book: CodeBook) -> str:
    col = book.clean_column
    return (f"SELECT {sql_encode(book, col)} AS {book.id_column}, "
            f"coalesce({sql_decode(book, sql_encode(book, col))}, {col}) AS {book.label_column} "
            f"FROM (SELECT DISTINCT {col} FROM clean) AS d")


def with_dimensions() -> str:
    parts = [CLEAN_CTE, FACT_CTE] + [f"{name} AS ({dimension_select(book)})"
                                     for name, book in CODE_BOOKS.items()]
    return "WITH " + ", ".join(parts)
