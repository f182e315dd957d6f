"""Every query with a SQL statement of its result gives the same rows as DuckDB.

Runs over the smallest scale and over the odd tables (NULLs, repeated rows
and repeated keys).
"""

from __future__ import annotations

import pytest

from marquee.jobs import analysis, marts, pipeline, quality, reports, streams, warehouse
from tests.conftest import assert_same_bag

CASES = {
    "clean_campaigns": (warehouse.clean_campaigns_job, warehouse.CLEAN_CAMPAIGNS_SQL),
    "campaign_null_profile": (warehouse.campaign_null_profile_job, warehouse.CAMPAIGN_NULL_PROFILE_SQL),
    "quarantine_bad_rows": (warehouse.quarantine_bad_rows_job, warehouse.QUARANTINE_BAD_ROWS_SQL),
    "dim_channel": (warehouse.dim_channel_job, warehouse.DIM_CHANNEL_SQL),
    "dim_target_audience": (warehouse.dim_target_audience_job, warehouse.DIM_TARGET_AUDIENCE_SQL),
    "fact_marketing": (warehouse.fact_marketing_job, warehouse.FACT_MARKETING_SQL),
    "wide_outcome": (warehouse.wide_outcome_job, warehouse.WIDE_OUTCOME_SQL),
    "wide_monthly": (warehouse.wide_monthly_job, warehouse.WIDE_MONTHLY_SQL),
    "partition_pruned_month": (warehouse.partition_pruned_month_job, warehouse.PARTITION_PRUNED_MONTH_SQL),
    "campaign_overview": (marts.campaign_overview_job, marts.CAMPAIGN_OVERVIEW_SQL),
    "customer_segmentation_insights": (marts.customer_segmentation_insights_job,
                                       marts.CUSTOMER_SEGMENTATION_INSIGHTS_SQL),
    "campaign_effectiveness_roi": (marts.campaign_effectiveness_roi_job, marts.CAMPAIGN_EFFECTIVENESS_ROI_SQL),
    "time_based_insights": (marts.time_based_insights_job, marts.TIME_BASED_INSIGHTS_SQL),
    "monthly_by_channel": (marts.monthly_by_channel_job, marts.MONTHLY_BY_CHANNEL_SQL),
    "monthly_by_customer_segment": (marts.monthly_by_customer_segment_job, marts.MONTHLY_BY_CUSTOMER_SEGMENT_SQL),
    "monthly_by_location_language": (marts.monthly_by_location_language_job,
                                     marts.MONTHLY_BY_LOCATION_LANGUAGE_SQL),
    "monthly_by_duration": (marts.monthly_by_duration_job, marts.MONTHLY_BY_DURATION_SQL),
    "check_not_null_columns": (quality.check_not_null_columns_job, quality.CHECK_NOT_NULL_COLUMNS_SQL),
    "check_relationships": (quality.check_relationships_job, quality.CHECK_RELATIONSHIPS_SQL),
    "quality_report": (quality.quality_report_job, quality.QUALITY_REPORT_SQL),
    "duplicate_report": (reports.duplicate_report_job, reports.DUPLICATE_REPORT_SQL),
    "id_conflicts": (reports.id_conflicts_job, reports.ID_CONFLICTS_SQL),
    "late_delivery_report": (reports.late_delivery_report_job, reports.LATE_DELIVERY_REPORT_SQL),
    "label_variants": (reports.label_variants_job, reports.LABEL_VARIANTS_SQL),
    "month_completeness_by_delivery": (reports.month_completeness_by_delivery_job,
                                       reports.MONTH_COMPLETENESS_BY_DELIVERY_SQL),
    "delivery_drift": (reports.delivery_drift_job, reports.DELIVERY_DRIFT_SQL),
    "unknown_labels": (reports.unknown_labels_job, reports.UNKNOWN_LABELS_SQL),
    "channel_segment_cube": (reports.channel_segment_cube_job, reports.CHANNEL_SEGMENT_CUBE_SQL),
    "top_campaigns_by_roi": (reports.top_campaigns_by_roi_job, reports.TOP_CAMPAIGNS_BY_ROI_SQL),
    "roi_percentiles_by_channel": (reports.roi_percentiles_by_channel_job, reports.ROI_PERCENTILES_BY_CHANNEL_SQL),
    "channel_month_over_month": (reports.channel_month_over_month_job, reports.CHANNEL_MONTH_OVER_MONTH_SQL),
    "conversion_anomalies": (reports.conversion_anomalies_job, reports.CONVERSION_ANOMALIES_SQL),
    "location_concentration": (reports.location_concentration_job, reports.LOCATION_CONCENTRATION_SQL),
    "record_roundtrip": (streams.record_roundtrip_job, streams.RECORD_ROUNDTRIP_SQL),
    "stream_ingest_to_raw": (streams.stream_ingest_to_raw_job, streams.STREAM_INGEST_TO_RAW_SQL),
    "stream_windowed_counts": (streams.stream_windowed_counts_job, streams.STREAM_WINDOWED_COUNTS_SQL),
    "stream_late_records": (streams.stream_late_records_job, streams.STREAM_LATE_RECORDS_SQL),
    "stream_watermark_drops": (streams.stream_watermark_drops_job, streams.STREAM_WATERMARK_DROPS_SQL),
    "stream_dedup_retries": (streams.stream_dedup_retries_job, streams.STREAM_DEDUP_RETRIES_SQL),
    "stream_session_activity": (streams.stream_session_activity_job, streams.STREAM_SESSION_ACTIVITY_SQL),
    "stream_quarantine": (streams.stream_quarantine_job, streams.STREAM_QUARANTINE_SQL),
    "stream_monthly_channel": (streams.stream_monthly_channel_job, streams.STREAM_MONTHLY_CHANNEL_SQL),
    "lambda_campaign_view": (streams.lambda_campaign_view_job, streams.LAMBDA_CAMPAIGN_VIEW_SQL),
    "land_campaign_file": (pipeline.land_campaign_file_job, pipeline.LAND_CAMPAIGN_FILE_SQL),
    "publish_warehouse_catalog": (marts.publish_warehouse_catalog_job, marts.PUBLISH_WAREHOUSE_CATALOG_SQL),
    "stream_correction_alerts": (streams.stream_correction_alerts_job, streams.STREAM_CORRECTION_ALERTS_SQL),
    "campaign_upsert_latest": (pipeline.campaign_upsert_latest_job, pipeline.CAMPAIGN_UPSERT_LATEST_SQL),
    "campaign_history_versions": (pipeline.campaign_history_versions_job, pipeline.CAMPAIGN_HISTORY_VERSIONS_SQL),
    "incremental_clean_by_delivery": (pipeline.incremental_clean_by_delivery_job,
                                      pipeline.INCREMENTAL_CLEAN_BY_DELIVERY_SQL),
    "withdraw_delivery": (pipeline.withdraw_delivery_job, pipeline.WITHDRAW_DELIVERY_SQL),
    "csv_sink": (pipeline.csv_sink_job, pipeline.CSV_SINK_SQL),
    "deposit_feature_lift": (analysis.deposit_feature_lift_job, analysis.DEPOSIT_FEATURE_LIFT_SQL),
    "deposit_rate_by_month": (analysis.deposit_rate_by_month_job, analysis.DEPOSIT_RATE_BY_MONTH_SQL),
    "bank_contacts_profile": (analysis.bank_contacts_profile_job, analysis.BANK_CONTACTS_PROFILE_SQL),
    "audience_channel_performance": (marts.audience_channel_performance_job, marts.AUDIENCE_CHANNEL_PERFORMANCE_SQL),
    "monthly_by_target_audience": (marts.monthly_by_target_audience_job, marts.MONTHLY_BY_TARGET_AUDIENCE_SQL),
    "campaign_kpis": (reports.campaign_kpis_job, reports.CAMPAIGN_KPIS_SQL),
    "running_clicks_by_company": (reports.running_clicks_by_company_job, reports.RUNNING_CLICKS_BY_COMPANY_SQL),
    "audience_gender_age_summary": (reports.audience_gender_age_summary_job, reports.AUDIENCE_GENDER_AGE_SUMMARY_SQL),
    "check_not_null": (quality.check_not_null_job, quality.CHECK_NOT_NULL_SQL),
    "check_unique": (quality.check_unique_job, quality.CHECK_UNIQUE_SQL),
    "check_accepted_values": (quality.check_accepted_values_job, quality.CHECK_ACCEPTED_VALUES_SQL),
    "check_unique_combination": (quality.check_unique_combination_job, quality.CHECK_UNIQUE_COMBINATION_SQL),
    "delivery_report": (streams.delivery_report_job, streams.DELIVERY_REPORT_SQL),
    "stream_latest_per_campaign": (streams.stream_latest_per_campaign_job, streams.STREAM_LATEST_PER_CAMPAIGN_SQL),
    "stream_running_channel_totals": (streams.stream_running_channel_totals_job, streams.STREAM_RUNNING_CHANNEL_TOTALS_SQL),
    "stream_batch_reconcile": (streams.stream_batch_reconcile_job, streams.STREAM_BATCH_RECONCILE_SQL),
    "dim_campaign": (warehouse.dim_campaign_job, warehouse.DIM_CAMPAIGN_SQL),
    "dim_company": (warehouse.dim_company_job, warehouse.DIM_COMPANY_SQL),
    "dim_customer_segment": (warehouse.dim_customer_segment_job, warehouse.DIM_CUSTOMER_SEGMENT_SQL),
    "dim_language": (warehouse.dim_language_job, warehouse.DIM_LANGUAGE_SQL),
    "time_partitioned_performance": (warehouse.time_partitioned_performance_job, warehouse.TIME_PARTITIONED_PERFORMANCE_SQL),
    "build_star_schema": (warehouse.build_star_schema_job, warehouse.BUILD_STAR_SCHEMA_SQL),
    "preview": (pipeline.preview_job, pipeline.PREVIEW_SQL),
    "batch_entry_monthly_channel": (pipeline.batch_entry_monthly_channel_job, marts.MONTHLY_BY_CHANNEL_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_small_scale_matches_sql(spark, small_dir, name):
    job, sql = CASES[name]
    assert_same_bag(job(spark, small_dir), small_dir, sql)


# Queries whose answer is fully determined even when one delivery holds two
# different rows for a campaign, as the odd tables do.
ODD_CASES = ["clean_campaigns", "fact_marketing", "monthly_by_channel", "quality_report",
             "duplicate_report", "id_conflicts", "label_variants", "stream_dedup_retries",
             "stream_late_records", "stream_watermark_drops", "stream_correction_alerts", "lambda_campaign_view", "bank_contacts_profile",
             "deposit_feature_lift", "withdraw_delivery", "incremental_clean_by_delivery", "csv_sink",
             "month_completeness_by_delivery", "delivery_drift"]


@pytest.mark.parametrize("name", ODD_CASES)
def test_odd_tables_match_sql(spark, odd_dir, name):
    job, sql = CASES[name]
    assert_same_bag(job(spark, odd_dir), odd_dir, sql)
