"""DuckDB statements of what the batch jobs return, written independently of the Spark code.

Each statement runs over the tables registered as views under their names. The tests run them
next to the Spark jobs and compare results; they restate the rules (parsing, event time,
cleaning, windows) in plain SQL rather than reuse any of the package's code.
"""

# Records of the source topic with payload text (NULL unless valid UTF-8 holding one JSON
# object), the parsed wire fields and the resolved event time. A quoted number in a double field
# is NULL; NaN and infinities, bare or quoted, are numbers.
RECORDS_CTE = r"""
records_raw AS (
  SELECT *, try(decode(value)) AS txt FROM sensor_messages
),
records_obj AS (
  SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS js
  FROM records_raw
),
records_fields AS (
  SELECT *,
    json_extract_string(js, '$.device_id') AS device_id,
    json_extract_string(js, '$.ts') AS ts,
    json_extract_string(js, '$.event_ts') AS alt_ts,
    CASE WHEN json_type(js, '$.temperature_c') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
           THEN CAST(json_extract(js, '$.temperature_c') AS DOUBLE)
         WHEN json_extract_string(js, '$.temperature_c') IN ('NaN', 'Infinity', '+Infinity', '-Infinity', 'INF', '+INF', '-INF')
           THEN CAST(replace(json_extract_string(js, '$.temperature_c'), 'INF', 'Infinity') AS DOUBLE) END AS temperature_c,
    CASE WHEN json_type(js, '$.vibration_g') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
           THEN CAST(json_extract(js, '$.vibration_g') AS DOUBLE)
         WHEN json_extract_string(js, '$.vibration_g') IN ('NaN', 'Infinity', '+Infinity', '-Infinity', 'INF', '+INF', '-INF')
           THEN CAST(replace(json_extract_string(js, '$.vibration_g'), 'INF', 'Infinity') AS DOUBLE) END AS vibration_g,
    json_extract_string(js, '$.status') AS status,
    json_extract_string(js, '$.site') AS site,
    json_extract_string(js, '$.line') AS line
  FROM records_obj
),
records_times AS (
  SELECT *,
    CASE WHEN regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,3})?(Z|[+-][0-9]{2}([0-9]{2})?)')
         THEN regexp_replace(regexp_replace(regexp_replace(regexp_replace(ts, 'Z$', '+0000'),
              '\.([0-9])([+-])', '.\100\2'), '\.([0-9]{2})([+-])', '.\10\2'), '([+-][0-9]{2})$', '\100') END AS ts_norm,
    CASE WHEN regexp_full_match(alt_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,3})?(Z|[+-][0-9]{2}([0-9]{2})?)')
         THEN regexp_replace(regexp_replace(regexp_replace(regexp_replace(alt_ts, 'Z$', '+0000'),
              '\.([0-9])([+-])', '.\100\2'), '\.([0-9]{2})([+-])', '.\10\2'), '([+-][0-9]{2})$', '\100') END AS alt_norm
  FROM records_fields
),
records AS (
  SELECT key, value, topic, "partition", "offset", "timestamp", js, device_id, ts, alt_ts AS event_ts_text,
    coalesce(try_strptime(ts_norm, ['%Y-%m-%dT%H:%M:%S.%g%z', '%Y-%m-%dT%H:%M:%S%z']),
             try_strptime(alt_norm, ['%Y-%m-%dT%H:%M:%S.%g%z', '%Y-%m-%dT%H:%M:%S%z'])) AS event_ts,
    temperature_c, vibration_g, status, site, line
  FROM records_times
),
readings AS (
  SELECT device_id, event_ts, temperature_c, vibration_g, status, site, line FROM records
),
clean AS (
  SELECT * FROM readings
  WHERE event_ts IS NOT NULL
    AND (temperature_c IS NULL OR (temperature_c > -50 AND temperature_c < 150))
    AND (vibration_g IS NULL OR vibration_g >= 0)
),
anomalies AS (
  SELECT * FROM clean WHERE temperature_c > 85 OR vibration_g > 0.5
)
"""


def with_records(select: str) -> str:
    return "WITH " + RECORDS_CTE.strip() + "\n" + select


READINGS_SQL = with_records("SELECT * FROM readings")

PARSE_EVENTS_SQL = with_records(
    "SELECT device_id, ts, event_ts_text AS event_ts, temperature_c, vibration_g, status, site, line FROM records")

RESOLVE_EVENT_TIME_SQL = with_records("SELECT ts, event_ts_text AS event_ts, event_ts AS event_time FROM records")

FILTER_EVENT_TIME_SQL = with_records("SELECT * FROM readings WHERE event_ts IS NOT NULL")

FILTER_TEMPERATURE_SQL = with_records(
    "SELECT * FROM readings WHERE temperature_c IS NULL OR (temperature_c > -50 AND temperature_c < 150)")

FILTER_VIBRATION_SQL = with_records("SELECT * FROM readings WHERE vibration_g IS NULL OR vibration_g >= 0")

CLEAN_READINGS_SQL = with_records("SELECT * FROM clean")

QUARANTINE_INVALID_TEMP_SQL = with_records(
    "SELECT * FROM readings WHERE temperature_c < -50 OR temperature_c > 150")

QUARANTINE_MISSING_KEY_SQL = with_records(
    "SELECT * FROM readings WHERE event_ts IS NULL OR device_id IS NULL")

DQ_SUMMARY_SQL = with_records("""
SELECT count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE temperature_c < -50 OR temperature_c > 150)::BIGINT AS out_of_range_temp,
       count(*) FILTER (WHERE event_ts IS NULL OR device_id IS NULL)::BIGINT AS missing_key
FROM readings""")

ANOMALIES_SQL = with_records("SELECT * FROM anomalies")

CLASSIFY_STATUS_SQL = with_records("""
SELECT *, CASE WHEN temperature_c > 85 AND vibration_g > 0.5 THEN 'HOT_VIB'
               WHEN temperature_c > 85 THEN 'HOT'
               WHEN vibration_g > 0.5 THEN 'VIB' ELSE 'OK' END AS label
FROM readings""")

STATUS_CONSISTENCY_SQL = with_records("""
SELECT status, label, count(*)::BIGINT AS n, coalesce(status = label, false) AS matches
FROM (SELECT status, CASE WHEN temperature_c > 85 AND vibration_g > 0.5 THEN 'HOT_VIB'
                          WHEN temperature_c > 85 THEN 'HOT'
                          WHEN vibration_g > 0.5 THEN 'VIB' ELSE 'OK' END AS label FROM clean)
GROUP BY status, label""")

ALERT_RATE_SQL = with_records("""
SELECT site, line, count(*)::BIGINT AS n_clean,
       count(*) FILTER (WHERE temperature_c > 85 OR vibration_g > 0.5)::BIGINT AS n_alerts,
       (count(*) FILTER (WHERE temperature_c > 85 OR vibration_g > 0.5))::DOUBLE / count(*) AS alert_share
FROM clean GROUP BY site, line""")

ALERT_RATE_BY_HOUR_SQL = with_records("""
SELECT to_timestamp(floor(epoch_us(event_ts) / 3600000000) * 3600) AS hour_start, site,
       count(*)::BIGINT AS n_clean,
       count(*) FILTER (WHERE temperature_c > 85 OR vibration_g > 0.5)::BIGINT AS n_alerts,
       (count(*) FILTER (WHERE temperature_c > 85 OR vibration_g > 0.5))::DOUBLE / count(*) AS alert_share
FROM clean GROUP BY ALL""")


def device_kpis_sql(window_seconds: int) -> str:
    """Per device and epoch-aligned tumbling window of ``window_seconds``."""
    return with_records(f"""
SELECT device_id, count(*)::BIGINT AS n_events, avg(temperature_c) AS avg_temperature_c,
       max(vibration_g) AS max_vibration_g, window_start, window_start + INTERVAL '{window_seconds} seconds' AS window_end,
       strftime(window_start AT TIME ZONE 'UTC', '%Y-%m-%d') AS date,
       strftime(window_start AT TIME ZONE 'UTC', '%H') AS hour
FROM (SELECT *, to_timestamp(floor(epoch_us(event_ts) / {window_seconds * 1_000_000}) * {window_seconds}) AS window_start
      FROM clean)
GROUP BY device_id, window_start""")


DEVICE_KPIS_SQL = device_kpis_sql(30)
DEVICE_KPIS_1MIN_SQL = device_kpis_sql(60)
DEVICE_KPIS_5MIN_SQL = device_kpis_sql(300)
DEVICE_KPIS_DAILY_SQL = device_kpis_sql(86400)

KPI_PARTITIONS_SQL = with_records("""
SELECT date, hour, count(*)::BIGINT AS n_rows, count(DISTINCT window_start)::BIGINT AS n_windows,
       count(DISTINCT device_id)::BIGINT AS n_devices, sum(n_events)::BIGINT AS n_events
FROM (
  SELECT device_id, count(*) AS n_events, window_start,
         strftime(window_start AT TIME ZONE 'UTC', '%Y-%m-%d') AS date,
         strftime(window_start AT TIME ZONE 'UTC', '%H') AS hour
  FROM (SELECT *, to_timestamp(floor(epoch_us(event_ts) / 30000000) * 30) AS window_start FROM clean)
  GROUP BY device_id, window_start)
GROUP BY date, hour""")

DQ_BY_DEVICE_SQL = with_records("""
SELECT r.device_id, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE event_ts IS NOT NULL AND (temperature_c IS NULL OR (temperature_c > -50 AND temperature_c < 150))
                   AND (vibration_g IS NULL OR vibration_g >= 0))::BIGINT AS clean,
  count(*) FILTER (WHERE event_ts IS NOT NULL AND (temperature_c IS NULL OR (temperature_c > -50 AND temperature_c < 150))
                   AND (vibration_g IS NULL OR vibration_g >= 0) AND (temperature_c > 85 OR vibration_g > 0.5))::BIGINT AS alerts,
  count(*) FILTER (WHERE temperature_c < -50 OR temperature_c > 150)::BIGINT AS out_of_range_temp,
  count(*) FILTER (WHERE event_ts IS NULL)::BIGINT AS no_time,
  count(*) FILTER (WHERE vibration_g < 0)::BIGINT AS negative_vibration
FROM readings r GROUP BY r.device_id""")

DEVICE_DAILY_SUMMARY_SQL = with_records("""
SELECT device_id, CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*)::BIGINT AS n_readings,
  count(*) FILTER (WHERE ok)::BIGINT AS n_clean,
  count(*) FILTER (WHERE ok AND (temperature_c > 85 OR vibration_g > 0.5))::BIGINT AS n_alerts,
  count(*) FILTER (WHERE temperature_c < -50 OR temperature_c > 150)::BIGINT AS n_invalid_temp,
  avg(temperature_c) FILTER (WHERE ok) AS avg_temperature_c,
  min(temperature_c) FILTER (WHERE ok) AS min_temperature_c,
  max(temperature_c) FILTER (WHERE ok) AS max_temperature_c,
  max(vibration_g) FILTER (WHERE ok) AS max_vibration_g
FROM (SELECT *, (temperature_c IS NULL OR (temperature_c > -50 AND temperature_c < 150))
                AND (vibration_g IS NULL OR vibration_g >= 0) AS ok
      FROM readings WHERE event_ts IS NOT NULL)
GROUP BY device_id, day""")

DEVICE_ACTIVITY_SQL = with_records("""
SELECT device_id, min(event_ts) AS first_seen, max(event_ts) AS last_seen, count(*)::BIGINT AS n_clean,
       count(DISTINCT CAST(event_ts AT TIME ZONE 'UTC' AS DATE))::BIGINT AS n_days,
       count(DISTINCT site)::BIGINT AS n_sites
FROM clean GROUP BY device_id""")

SITE_LINE_HOURLY_KPIS_SQL = with_records("""
SELECT to_timestamp(floor(epoch_us(event_ts) / 3600000000) * 3600) AS window_start, site, line,
       count(*)::BIGINT AS n_events, count(DISTINCT device_id)::BIGINT AS n_devices,
       avg(temperature_c) AS avg_temperature_c, max(vibration_g) AS max_vibration_g,
       count(*) FILTER (WHERE temperature_c > 85 OR vibration_g > 0.5)::BIGINT AS n_alerts
FROM clean GROUP BY ALL""")

REJECTED_READINGS_SQL = with_records("""
SELECT * FROM (
  SELECT *, event_ts IS NULL AS no_time, device_id IS NULL AS no_device,
    coalesce(temperature_c < -50 OR temperature_c > 150, false) AS temp_out_of_range,
    coalesce(temperature_c = -50 OR temperature_c = 150, false) AS temp_at_limit,
    coalesce(vibration_g < 0, false) AS negative_vibration,
    event_ts IS NOT NULL AND (temperature_c IS NULL OR (temperature_c > -50 AND temperature_c < 150))
      AND (vibration_g IS NULL OR vibration_g >= 0) AS clean,
    coalesce(temperature_c < -50 OR temperature_c > 150, false) OR event_ts IS NULL OR device_id IS NULL AS quarantined
  FROM readings)
WHERE NOT clean OR quarantined""")

HOTTEST_DEVICES_DAILY_SQL = with_records("""
SELECT day, rank, device_id, avg_temperature_c, n_events FROM (
  SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY avg_temperature_c DESC, device_id ASC) AS INTEGER) AS rank,
         device_id, avg_temperature_c, n_events
  FROM (SELECT device_id, CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS day, avg(temperature_c) AS avg_temperature_c,
               count(*)::BIGINT AS n_events
        FROM clean GROUP BY ALL)
  WHERE device_id IS NOT NULL AND avg_temperature_c IS NOT NULL)
WHERE rank <= 10""")

ALERT_EPISODES_SQL = with_records("""
SELECT device_id, min(event_ts) AS start_ts, max(event_ts) AS end_ts, count(*)::BIGINT AS n_alerts,
       max(temperature_c) AS max_temperature_c, max(vibration_g) AS max_vibration_g
FROM (SELECT *, sum(new) OVER (PARTITION BY device_id ORDER BY event_ts RANGE UNBOUNDED PRECEDING) AS episode
      FROM (SELECT *, CASE WHEN prev IS NULL OR event_ts - prev > INTERVAL 60 SECOND THEN 1 ELSE 0 END AS new
            FROM (SELECT *, max(event_ts) OVER (PARTITION BY device_id ORDER BY event_ts
                                                RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS prev
                  FROM anomalies)))
GROUP BY device_id, episode""")

DEVICE_GAPS_SQL = with_records("""
SELECT device_id, prev AS gap_start, event_ts AS gap_end,
       (epoch_us(event_ts) - epoch_us(prev)) / 1e6 AS gap_seconds
FROM (SELECT device_id, event_ts, lag(event_ts) OVER (PARTITION BY device_id ORDER BY event_ts) AS prev
      FROM (SELECT DISTINCT device_id, event_ts FROM clean WHERE device_id IS NOT NULL))
WHERE event_ts - prev > INTERVAL 600 SECOND""")

PARTITION_OFFSET_RANGES_SQL = """
SELECT topic, "partition", min("offset") AS min_offset, max("offset") AS max_offset, count(*)::BIGINT AS n_records,
       count(DISTINCT "offset")::BIGINT AS n_distinct,
       (max("offset") - min("offset") + 1 - count(DISTINCT "offset"))::BIGINT AS n_missing,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM sensor_messages GROUP BY topic, "partition"
"""

TOPIC_THROUGHPUT_SQL = """
SELECT "partition", to_timestamp(floor(epoch_us("timestamp") / 60000000) * 60) AS minute_start,
       count(*)::BIGINT AS n_records, sum(coalesce(octet_length(value), 0))::BIGINT AS n_bytes,
       count(key)::BIGINT AS n_keyed
FROM sensor_messages GROUP BY ALL
"""

# The curated table: its reports read stored values as they are.
CURATED_PARTITION_SCAN_SQL = "SELECT * FROM curated_kpis WHERE date = '2026-02-26' AND hour = '00'"

CURATED_DUPLICATE_WINDOWS_SQL = """
SELECT device_id, window_start, count(*)::BIGINT AS n_rows,
       count(DISTINCT (n_events, avg_temperature_c, max_vibration_g, window_end, date, hour))::BIGINT AS n_versions,
       min(n_events) AS min_n_events, max(n_events) AS max_n_events
FROM curated_kpis GROUP BY device_id, window_start HAVING count(*) > 1
"""

CURATED_PARTITION_INVENTORY_SQL = """
SELECT date, hour, count(*)::BIGINT AS n_rows, count(DISTINCT (device_id, window_start))::BIGINT AS n_keys,
       min(window_start) AS min_window_start, max(window_start) AS max_window_start,
       count(*) FILTER (WHERE date <> strftime(window_start AT TIME ZONE 'UTC', '%Y-%m-%d')
                          OR hour <> strftime(window_start AT TIME ZONE 'UTC', '%H'))::BIGINT AS n_misfiled
FROM curated_kpis GROUP BY date, hour
"""

CURATED_DAILY_ROLLUP_SQL = """
WITH best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY device_id, window_start
                                 ORDER BY n_events DESC, avg_temperature_c DESC NULLS LAST) AS rn
    FROM curated_kpis) WHERE rn = 1)
SELECT device_id, CAST(window_start AT TIME ZONE 'UTC' AS DATE) AS day, count(*)::BIGINT AS n_windows,
       sum(n_events)::BIGINT AS n_events,
       sum(avg_temperature_c * n_events) FILTER (WHERE avg_temperature_c IS NOT NULL)
         / sum(n_events) FILTER (WHERE avg_temperature_c IS NOT NULL) AS avg_temperature_c,
       max(max_vibration_g) AS max_vibration_g
FROM best GROUP BY ALL
"""

ALERT_HISTORY_CTE = r"""
WITH alerts AS (
  SELECT key, value, count(*)::BIGINT AS n_copies, min("timestamp") AS first_ts FROM alert_messages GROUP BY key, value
),
parsed AS (
  SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS js
  FROM (SELECT *, try(decode(value)) AS txt FROM alerts)
),
typed AS (
  SELECT json_extract_string(js, '$.device_id') AS device_id,
    CASE WHEN regexp_full_match(json_extract_string(js, '$.event_ts'),
                                '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,3})?(Z|[+-][0-9]{2}:[0-9]{2})')
         THEN try_strptime(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
                json_extract_string(js, '$.event_ts'), 'Z$', '+00:00'), '\.([0-9])([+-])', '.\100\2'),
                '\.([0-9]{2})([+-])', '.\10\2'), '([+-][0-9]{2}):([0-9]{2})$', '\1\2'),
              ['%Y-%m-%dT%H:%M:%S.%g%z', '%Y-%m-%dT%H:%M:%S%z']) END AS event_ts,
    CASE WHEN json_type(js, '$.temperature_c') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(js, '$.temperature_c') AS DOUBLE)
         WHEN json_extract_string(js, '$.temperature_c') = 'NaN' THEN CAST('NaN' AS DOUBLE) END AS temperature_c,
    CASE WHEN json_type(js, '$.vibration_g') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(js, '$.vibration_g') AS DOUBLE)
         WHEN json_extract_string(js, '$.vibration_g') = 'NaN' THEN CAST('NaN' AS DOUBLE) END AS vibration_g
  FROM parsed
)
"""

ALERT_HISTORY_BY_DEVICE_SQL = ALERT_HISTORY_CTE + """
SELECT device_id, CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*)::BIGINT AS n_alerts,
       count(*) FILTER (WHERE temperature_c > 85)::BIGINT AS n_hot,
       count(*) FILTER (WHERE vibration_g > 0.5)::BIGINT AS n_vib,
       min(event_ts) AS first_ts, max(event_ts) AS last_ts
FROM typed GROUP BY ALL
"""


def _report(where: str) -> str:
    return f"""
SELECT window_start, window_end, device_id, n_events,
       CAST(round(CAST(CAST(avg_temperature_c AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS avg_temperature_c,
       max_vibration_g
FROM curated_kpis {where}
ORDER BY window_start DESC, device_id ASC NULLS FIRST LIMIT 50
"""


LATEST_KPIS_SQL = _report("")
CURATED_REPORT_HOUR_SQL = _report("WHERE date = '2026-02-26' AND hour = '07'")

DEVICE_LINE_MISMATCH_SQL = with_records(""",
counts AS (
  SELECT device_id, line, count(*)::BIGINT AS n FROM clean WHERE device_id IS NOT NULL GROUP BY device_id, line
),
usual AS (
  SELECT device_id, line AS usual_line FROM (
    SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY n DESC, line ASC) AS rk
    FROM counts WHERE line IS NOT NULL) WHERE rk = 1
)
SELECT c.device_id, u.usual_line, sum(n)::BIGINT AS n_clean,
       sum(CASE WHEN line IS NOT NULL AND usual_line IS NOT NULL AND line <> usual_line THEN n ELSE 0 END)::BIGINT AS n_other_line,
       sum(CASE WHEN line IS NOT NULL AND usual_line IS NOT NULL AND line <> usual_line THEN n ELSE 0 END)::DOUBLE / sum(n) AS other_share
FROM counts c LEFT JOIN usual u ON c.device_id = u.device_id
GROUP BY c.device_id, u.usual_line""")

CURATED_BACKFILL_SQL = DEVICE_KPIS_SQL

CLOCK_SKEW_READINGS_SQL = with_records("""
SELECT "partition", "offset", "timestamp", device_id, event_ts,
       (epoch_us(event_ts) - epoch_us("timestamp")) / 1e6 AS ahead_seconds,
       event_ts IS NOT NULL AND (temperature_c IS NULL OR (temperature_c > -50 AND temperature_c < 150))
         AND (vibration_g IS NULL OR vibration_g >= 0) AS clean
FROM records
WHERE event_ts IS NOT NULL AND (epoch_us(event_ts) - epoch_us("timestamp")) / 1e6 > 300""")


def stream_replay_cte(window_seconds: int = 30, delay_seconds: int = 30, trigger_seconds: int = 10,
                      stop_after_batch: int | None = None) -> str:
    """The streaming job's batches, watermarks and late readings over the source archive: batch b
    is the b-th non-empty trigger interval of broker time; a clean reading is late when its
    window ends at or before the latest clean event time of batches up to b-2, minus the delay."""
    slot = "batch" if stop_after_batch is None else f"batch + CASE WHEN batch > {stop_after_batch} THEN 1 ELSE 0 END"
    extra = "" if stop_after_batch is None else f"UNION ALL SELECT NULL, {stop_after_batch + 1}, NULL"
    return f""",
intervals AS (
  SELECT iv, row_number() OVER (ORDER BY iv) - 1 AS batch
  FROM (SELECT DISTINCT floor(epoch_us("timestamp") / {trigger_seconds * 1_000_000}) AS iv FROM sensor_messages)
),
batched AS (
  SELECT r.*, i.batch,
    r.event_ts IS NOT NULL AND (r.temperature_c IS NULL OR (r.temperature_c > -50 AND r.temperature_c < 150))
      AND (r.vibration_g IS NULL OR r.vibration_g >= 0) AS is_clean
  FROM records r JOIN intervals i ON floor(epoch_us(r."timestamp") / {trigger_seconds * 1_000_000}) = i.iv
),
per_batch AS (
  SELECT batch, {slot} AS slot, max(event_ts) FILTER (WHERE is_clean) AS bmax FROM batched GROUP BY batch
  {extra}
),
marks AS (
  SELECT batch, lag(seen, 2) OVER (ORDER BY slot) - INTERVAL {delay_seconds} SECOND AS late_before
  FROM (SELECT *, max(bmax) OVER (ORDER BY slot ROWS UNBOUNDED PRECEDING) AS seen FROM per_batch)
),
final_mark AS (SELECT max(bmax) - INTERVAL {delay_seconds} SECOND AS emit_until FROM per_batch),
judged AS (
  SELECT b.*, m.late_before AS watermark,
         to_timestamp(floor(epoch_us(b.event_ts) / {window_seconds * 1_000_000}) * {window_seconds}) AS window_start,
         to_timestamp(floor(epoch_us(b.event_ts) / {window_seconds * 1_000_000}) * {window_seconds} + {window_seconds}) AS window_end
  FROM batched b JOIN marks m ON b.batch = m.batch
  WHERE b.is_clean
),
on_time_windows AS (
  SELECT device_id, count(*)::BIGINT AS n_events, avg(temperature_c) AS avg_temperature_c,
         max(vibration_g) AS max_vibration_g, window_start, window_end,
         strftime(window_start AT TIME ZONE 'UTC', '%Y-%m-%d') AS date,
         strftime(window_start AT TIME ZONE 'UTC', '%H') AS hour
  FROM judged WHERE NOT coalesce(window_end <= watermark, false)
  GROUP BY device_id, window_start, window_end
)
"""


def _stream_sql(select: str, **kw) -> str:
    return "WITH " + RECORDS_CTE.strip() + stream_replay_cte(**kw) + select


STREAM_LATE_DATA_SQL = _stream_sql("""
SELECT device_id, event_ts, temperature_c, vibration_g, status, site, line, batch::BIGINT AS batch, window_end, watermark
FROM judged WHERE coalesce(window_end <= watermark, false)""")

STREAM_CURATED_KPIS_SQL = _stream_sql(
    "SELECT w.* FROM on_time_windows w, final_mark f WHERE w.window_end <= f.emit_until")

STREAM_KPIS_1MIN_WATERMARK_2MIN_SQL = _stream_sql(
    "SELECT w.* FROM on_time_windows w, final_mark f WHERE w.window_end <= f.emit_until",
    window_seconds=60, delay_seconds=120, trigger_seconds=30)

STREAM_RESTART_SQL = _stream_sql(
    "SELECT w.* FROM on_time_windows w, final_mark f WHERE w.window_end <= f.emit_until", stop_after_batch=100)

KPI_UPSERT_SQL = _stream_sql("SELECT * FROM on_time_windows")

STREAM_DQ_SUMMARY_SQL = _stream_sql("""
SELECT batch::INTEGER AS epoch_id, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE temperature_c < -50 OR temperature_c > 150)::BIGINT AS out_of_range_temp,
       count(*) FILTER (WHERE event_ts IS NULL OR device_id IS NULL)::BIGINT AS missing_key
FROM batched GROUP BY batch""")

ALERT_READBACK_SQL = r"""
WITH parsed AS (
  SELECT "partition", "offset", try(decode(key)) AS key,
         CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS js
  FROM (SELECT *, try(decode(value)) AS txt FROM alert_messages)
)
SELECT "partition", "offset", key,
  json_extract_string(js, '$.device_id') AS device_id,
  CASE WHEN regexp_full_match(json_extract_string(js, '$.event_ts'),
                              '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,3})?(Z|[+-][0-9]{2}:[0-9]{2})')
       THEN try_strptime(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
              json_extract_string(js, '$.event_ts'), 'Z$', '+00:00'), '\.([0-9])([+-])', '.\100\2'),
              '\.([0-9]{2})([+-])', '.\10\2'), '([+-][0-9]{2}):([0-9]{2})$', '\1\2'),
            ['%Y-%m-%dT%H:%M:%S.%g%z', '%Y-%m-%dT%H:%M:%S%z']) END AS event_ts,
  CASE WHEN json_type(js, '$.temperature_c') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(js, '$.temperature_c') AS DOUBLE)
       WHEN json_extract_string(js, '$.temperature_c') = 'NaN' THEN CAST('NaN' AS DOUBLE) END AS temperature_c,
  CASE WHEN json_type(js, '$.vibration_g') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(js, '$.vibration_g') AS DOUBLE)
       WHEN json_extract_string(js, '$.vibration_g') = 'NaN' THEN CAST('NaN' AS DOUBLE) END AS vibration_g,
  json_extract_string(js, '$.status') AS status,
  json_extract_string(js, '$.site') AS site,
  json_extract_string(js, '$.line') AS line
FROM parsed
"""
