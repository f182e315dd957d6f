"""Column names and types of the campaign data at each stage."""

from __future__ import annotations

from pyspark.sql import types as T

# The 16 data columns of a delivered campaign CSV line, in file order.
RAW_DATA_COLUMNS = [
    "Campaign_ID", "Company", "Campaign_Type", "Target_Audience", "Duration",
    "Channel_Used", "Conversion_Rate", "Acquisition_Cost", "ROI", "Location",
    "Language", "Clicks", "Impressions", "Engagement_Score", "Customer_Segment",
    "Date",
]

# Landing columns added by the raw zone.
LANDING_COLUMNS = ["source_file", "landed_at"]

# Explicit schema for reading a delivery CSV: no type inference.
RAW_CSV_SCHEMA = T.StructType([
    T.StructField("Campaign_ID", T.LongType()),
    T.StructField("Company", T.StringType()),
    T.StructField("Campaign_Type", T.StringType()),
    T.StructField("Target_Audience", T.StringType()),
    T.StructField("Duration", T.StringType()),
    T.StructField("Channel_Used", T.StringType()),
    T.StructField("Conversion_Rate", T.DoubleType()),
    T.StructField("Acquisition_Cost", T.StringType()),
    T.StructField("ROI", T.DoubleType()),
    T.StructField("Location", T.StringType()),
    T.StructField("Language", T.StringType()),
    T.StructField("Clicks", T.IntegerType()),
    T.StructField("Impressions", T.IntegerType()),
    T.StructField("Engagement_Score", T.IntegerType()),
    T.StructField("Customer_Segment", T.StringType()),
    T.StructField("Date", T.StringType()),
])

# Record schemas of the campaign topic.  No wire field may be NULL.
WIRE_KEY_SCHEMA = T.StructType([T.StructField("Campaign_ID", T.LongType(), False)])
WIRE_VALUE_SCHEMA = T.StructType([
    T.StructField("Campaign_ID", T.LongType(), False),
    T.StructField("Company", T.StringType(), False),
    T.StructField("Campaign_Type", T.StringType(), False),
    T.StructField("Target_Audience", T.StringType(), False),
    T.StructField("Duration", T.StringType(), False),
    T.StructField("Channel_Used", T.StringType(), False),
    T.StructField("Conversion_Rate", T.FloatType(), False),
    T.StructField("Acquisition_Cost", T.StringType(), False),
    T.StructField("ROI", T.FloatType(), False),
    T.StructField("Location", T.StringType(), False),
    T.StructField("Language", T.StringType(), False),
    T.StructField("Clicks", T.IntegerType(), False),
    T.StructField("Impressions", T.IntegerType(), False),
    T.StructField("Engagement_Score", T.IntegerType(), False),
    T.StructField("Customer_Segment", T.StringType(), False),
    T.StructField("Date", T.StringType(), False),
])

# Topic rows as a Kafka-style source presents them.
TOPIC_SCHEMA = T.StructType([
    T.StructField("key", WIRE_KEY_SCHEMA),
    T.StructField("value", WIRE_VALUE_SCHEMA),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# The clean campaign table: 16 parsed columns plus two derived from the audience.
CLEAN_SCHEMA = T.StructType([
    T.StructField("campaign_id", T.LongType()),
    T.StructField("company", T.StringType()),
    T.StructField("campaign_type", T.StringType()),
    T.StructField("target_audience", T.StringType()),
    T.StructField("duration", T.IntegerType()),
    T.StructField("channel_used", T.StringType()),
    T.StructField("conversion_rate", T.DoubleType()),
    T.StructField("acquisition_cost", T.DecimalType(18, 2)),
    T.StructField("roi", T.DoubleType()),
    T.StructField("location", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("clicks", T.LongType()),
    T.StructField("impressions", T.LongType()),
    T.StructField("engagement_score", T.IntegerType()),
    T.StructField("customer_segment", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("gender", T.StringType()),
    T.StructField("age_group", T.StringType()),
])
CLEAN_COLUMNS = [f.name for f in CLEAN_SCHEMA.fields]

# The campaign fact, in its documented column order.
FACT_COLUMNS = [
    "campaign_id", "campaign_type_id", "company_id", "audience_id", "duration",
    "channel_id", "conversion_rate", "acquisition_cost", "roi", "location",
    "language_id", "clicks", "impressions", "engagement_score",
    "customer_segment_id", "date",
]

# Wide views: the fact with ids turned back into labels.
WIDE_OUTCOME_COLUMNS = [
    "campaign_id", "campaign_type_name", "company_name", "audience_type", "duration",
    "channel_type", "conversion_rate", "acquisition_cost", "roi", "language_type",
    "clicks", "impressions", "engagement_score", "customer_segment_type", "date",
]
WIDE_MONTHLY_COLUMNS = [
    "campaign_id", "company_name", "audience_type", "duration", "channel_type",
    "conversion_rate", "acquisition_cost", "roi", "language_type", "clicks",
    "location", "impressions", "engagement_score", "customer_segment_type", "date",
]
