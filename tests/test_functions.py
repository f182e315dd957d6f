"""Edge cases of the parsing, normalising and encoding expressions."""

from __future__ import annotations

import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from marquee.functions import parsing as P
from marquee.functions.codebooks import CHANNEL, COMPANY
from marquee.operators import cleaning, star


def one_column(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_parse_currency(spark):
    df = one_column(spark, ["$16,174.00", "16174.00", "$499,955.17", "n/a", "USD 1,200.00", None])
    got = [r[0] for r in df.select(P.parse_currency("v")).collect()]
    assert got == [Decimal("16174.00"), Decimal("16174.00"), Decimal("499955.17"), None, None, None]


def test_parse_date(spark):
    df = one_column(spark, ["2021-01-05", "2021-02-30", "2021-1-5", "01/05/2021", " 2022-06-15", None])
    got = [r[0] for r in df.select(P.parse_date("v")).collect()]
    assert got == [datetime.date(2021, 1, 5), None, None, None, None, None]


def test_parse_duration(spark):
    df = one_column(spark, ["30 days", "30", "1 day", "30 Days", "45 days ", "two weeks", None])
    got = [r[0] for r in df.select(P.parse_duration("v")).collect()]
    assert got == [30, 30, None, None, 45, None, None]


def test_normalize_label_keeps_tabs(spark):
    df = one_column(spark, [" TechCorp ", "\tTechCorp"])
    assert [r[0] for r in df.select(P.normalize_label("v")).collect()] == ["techcorp", "\ttechcorp"]


def test_normalize_rate(spark):
    df = one_column(spark, [0.08, 1.0, 8.0, 250.0], "double")
    assert [r[0] for r in df.select(P.normalize_rate("v")).collect()] == [0.08, 1.0, 0.08, 2.5]


def test_gender_and_age_group(spark):
    df = one_column(spark, ["women 35-44", "men 18-24", "all ages", "small firms", "men 18 - 24", None])
    got = [(r[0], r[1]) for r in df.select(P.extract_gender("v"), P.extract_age_group("v")).collect()]
    assert got == [("Women", "35-44"), ("Men", "18-24"), ("All", ""), ("", ""), ("Men", ""), (None, None)]


def test_metric_filter_drops_null_nan_and_negative(spark):
    df = one_column(spark, [0.0, -1.0, None, float("nan"), 2.0], "double")
    kept = df.filter(P.is_valid_metric("v")).collect()
    assert [r[0] for r in kept] == [0.0, 2.0]


def test_widen_float_restores_decimal_value(spark):
    df = spark.createDataFrame([(0.05,)], "v float")
    assert df.select(P.widen_float("v")).first()[0] == 0.05


def test_code_book_lookup(spark):
    df = one_column(spark, ["youtube", "podcast", None, "google ads"])
    got = df.select(CHANNEL.encode(F.col("v")), CHANNEL.display(F.col("v"))).collect()
    assert [tuple(r) for r in got] == [(2, "YouTube"), (None, "podcast"), (None, None), (1, "Google Ads")]


def raw_row(**overrides):
    # A made-up campaign row for the tests.
    row = {"Campaign_ID": 1, "Company": "TechCorp", "Campaign_Type": "Email",
           "Target_Audience": "Men 18-24", "Duration": "30 days", "Channel_Used": " YOUTUBE ",
           "Conversion_Rate": 0.05, "Acquisition_Cost": "$1,000.00", "ROI": 2.0, "Location": "Northport",
           "Language": "English", "Clicks": 10, "Impressions": 100, "Engagement_Score": 50,
           "Customer_Segment": "Foodies", "Date": "2024-03-05"}
    row.update(overrides)
    return row


RAW_DDL = ("Campaign_ID bigint, Company string, Campaign_Type string, Target_Audience string, "
           "Duration string, Channel_Used string, Conversion_Rate double, Acquisition_Cost string, "
           "ROI double, Location string, Language string, Clicks int, Impressions int, "
           "Engagement_Score int, Customer_Segment string, Date string")


def test_clean_then_dedup_folds_case_variants_but_keeps_changed_versions(spark):
    rows = [raw_row(), raw_row(Company=" techcorp "), raw_row(Clicks=11)]
    raw = spark.createDataFrame([tuple(r.values()) for r in rows], RAW_DDL)
    clean = cleaning.clean_campaigns(raw)
    assert clean.count() == 2


def test_fact_keeps_type_and_company_ids_apart(spark):
    raw = spark.createDataFrame([tuple(raw_row().values())], RAW_DDL)
    fact = star.fact_marketing(cleaning.clean_campaigns(raw)).first()
    assert (fact["campaign_type_id"], fact["company_id"], fact["channel_id"]) == (1, 5, 2)
    assert COMPANY.labels[fact["company_id"] - 1] == "TechCorp"


def test_quarantine_reports_first_rule(spark):
    rows = [raw_row(ROI=-1.0, Acquisition_Cost="n/a"), raw_row(Acquisition_Cost="n/a", Date="x"),
            raw_row(Date="2021-1-5"), raw_row(Duration="1 day"), raw_row()]
    raw = spark.createDataFrame([tuple(r.values()) for r in rows], RAW_DDL)
    reasons = [r["reason"] for r in raw.select(cleaning.quarantine_reason(raw).alias("reason")).collect()]
    assert reasons == ["metric", "cost", "date", "duration", None]
