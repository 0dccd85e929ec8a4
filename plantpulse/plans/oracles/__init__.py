"""Named DuckDB statements of query results, for checking the Spark jobs."""

from __future__ import annotations

from plantpulse.plans import reference_sql as R


def statements() -> dict[str, str]:
    return {
        "readings": R.READINGS_SQL,
        "parse_events": R.PARSE_EVENTS_SQL,
        "resolve_event_time": R.RESOLVE_EVENT_TIME_SQL,
        "filter_event_time": R.FILTER_EVENT_TIME_SQL,
        "filter_temperature": R.FILTER_TEMPERATURE_SQL,
        "filter_vibration": R.FILTER_VIBRATION_SQL,
        "clean_readings": R.CLEAN_READINGS_SQL,
        "quarantine_invalid_temp": R.QUARANTINE_INVALID_TEMP_SQL,
        "quarantine_missing_key": R.QUARANTINE_MISSING_KEY_SQL,
        "dq_summary": R.DQ_SUMMARY_SQL,
        "anomalies": R.ANOMALIES_SQL,
        "classify_status": R.CLASSIFY_STATUS_SQL,
        "status_consistency": R.STATUS_CONSISTENCY_SQL,
        "alert_rate": R.ALERT_RATE_SQL,
        "alert_rate_by_hour": R.ALERT_RATE_BY_HOUR_SQL,
        "device_kpis": R.DEVICE_KPIS_SQL,
        "device_kpis_1min": R.DEVICE_KPIS_1MIN_SQL,
        "device_kpis_5min": R.DEVICE_KPIS_5MIN_SQL,
        "device_kpis_daily": R.DEVICE_KPIS_DAILY_SQL,
        "kpi_partitions": R.KPI_PARTITIONS_SQL,
        "dq_by_device": R.DQ_BY_DEVICE_SQL,
        "device_daily_summary": R.DEVICE_DAILY_SUMMARY_SQL,
        "device_activity": R.DEVICE_ACTIVITY_SQL,
        "site_line_hourly_kpis": R.SITE_LINE_HOURLY_KPIS_SQL,
        "rejected_readings": R.REJECTED_READINGS_SQL,
        "hottest_devices_daily": R.HOTTEST_DEVICES_DAILY_SQL,
        "alert_episodes": R.ALERT_EPISODES_SQL,
        "device_gaps": R.DEVICE_GAPS_SQL,
        "partition_offset_ranges": R.PARTITION_OFFSET_RANGES_SQL,
        "topic_throughput": R.TOPIC_THROUGHPUT_SQL,
        "curated_partition_scan": R.CURATED_PARTITION_SCAN_SQL,
        "curated_duplicate_windows": R.CURATED_DUPLICATE_WINDOWS_SQL,
        "curated_partition_inventory": R.CURATED_PARTITION_INVENTORY_SQL,
        "curated_daily_rollup": R.CURATED_DAILY_ROLLUP_SQL,
        "alert_history_by_device": R.ALERT_HISTORY_BY_DEVICE_SQL,
        "latest_kpis": R.LATEST_KPIS_SQL,
        "curated_report_hour": R.CURATED_REPORT_HOUR_SQL,
        "device_line_mismatch": R.DEVICE_LINE_MISMATCH_SQL,
        "curated_backfill": R.CURATED_BACKFILL_SQL,
        "clock_skew_readings": R.CLOCK_SKEW_READINGS_SQL,
        "stream_late_data": R.STREAM_LATE_DATA_SQL,
        "stream_curated_kpis": R.STREAM_CURATED_KPIS_SQL,
        "stream_kpis_1min_watermark_2min": R.STREAM_KPIS_1MIN_WATERMARK_2MIN_SQL,
        "stream_restart": R.STREAM_RESTART_SQL,
        "kpi_upsert": R.KPI_UPSERT_SQL,
        "stream_dq_summary": R.STREAM_DQ_SUMMARY_SQL,
        "alert_readback": R.ALERT_READBACK_SQL,
    }
