"""Reference SQL (DuckDB dialect) stating what each batch job returns.

The statements run over views named after the tables (``reading_lines``,
``alert_messages``, ``fleet_roster``).  They are an independent formulation
used by the tests to check the Spark jobs; they are not used by the jobs.
Instants are returned as UTC wall-clock ``TIMESTAMP`` values.
"""

# Typed readings and the first failing check of every record.
_CLASSIFIED = r"""
classified AS (
  SELECT topic_partition, msg_offset, broker_time, line, f,
         f[1] AS car_id,
         CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS speed,
         CASE WHEN regexp_full_match(acc, '[+-]?(?:NaN|Infinity|(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?[fFdD]?)')
              THEN TRY_CAST(regexp_replace(acc, '[fFdD]$', '') AS DOUBLE) END AS acceleration,
         CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS BIGINT) END AS ms
  FROM (SELECT *, string_split(line, ',') AS f,
               regexp_replace(string_split(line, ',')[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS acc
        FROM reading_lines)
),
checked AS (
  SELECT *, CASE
      WHEN line IS NULL THEN 'null_line'
      WHEN NOT regexp_matches(line, '(?s)^(?:[^,]*,){3}.*?[^,]') THEN 'too_few_fields'
      WHEN speed IS NULL THEN 'bad_speed'
      WHEN acceleration IS NULL THEN 'bad_acceleration'
      WHEN ms IS NULL THEN 'bad_time'
    END AS reason
  FROM classified
),
readings AS (
  SELECT topic_partition, msg_offset, broker_time, car_id, speed, acceleration, ms,
         CASE WHEN ms BETWEEN -9223372036850000 AND 9223372036849999
              THEN make_timestamp(ms * 1000) END AS event_time
  FROM checked WHERE reason IS NULL
)"""


def _windows(size_ms: int, slide_ms: int) -> str:
    return f"""
assigned AS (
  SELECT r.*, (r.ms - (((r.ms % {slide_ms}) + {slide_ms}) % {slide_ms})) - k * {slide_ms} AS start_ms
  FROM readings r, range({-(-size_ms // slide_ms)}) AS t(k)
),
windowed AS (
  SELECT * FROM assigned WHERE ms < start_ms + {size_ms}
),
means AS (
  SELECT car_id, start_ms, CAST(sum(speed) AS DOUBLE) / count(*) AS mean_speed,
         CAST(count(*) AS BIGINT) AS readings
  FROM windowed GROUP BY car_id, start_ms
),
reports AS (
  SELECT car_id, floor(mean_speed * 100.0 + 0.5) / CAST(100.0 AS DOUBLE) AS avg_speed,
         make_timestamp(start_ms * 1000) AS window_start,
         make_timestamp((start_ms + {size_ms}) * 1000) AS window_end
  FROM means
)"""


_SLIDING = _windows(5000, 2000)
_TUMBLING = _windows(5000, 5000)

VALID_READINGS_SQL = f"""WITH {_CLASSIFIED}
SELECT topic_partition, msg_offset, car_id, speed, acceleration, event_time FROM readings"""

READING_REJECTS_SQL = f"""WITH {_CLASSIFIED}
SELECT topic_partition, msg_offset, timezone('UTC', broker_time) AS broker_time, line, reason
FROM checked WHERE reason IS NOT NULL"""

REJECT_REASON_COUNTS_SQL = f"""WITH {_CLASSIFIED}
SELECT reason, CAST(count(*) AS BIGINT) AS records FROM checked
WHERE reason IS NOT NULL GROUP BY reason"""

READING_DEDUP_SQL = """SELECT DISTINCT topic_partition, msg_offset,
  timezone('UTC', broker_time) AS broker_time, line FROM reading_lines"""

SLIDING_WINDOWS_SQL = f"""WITH {_CLASSIFIED}, {_SLIDING}
SELECT topic_partition, msg_offset, car_id, speed, event_time,
       make_timestamp(start_ms * 1000) AS window_start,
       make_timestamp((start_ms + 5000) * 1000) AS window_end
FROM windowed"""

WINDOW_AVG_SPEED_SQL = f"""WITH {_CLASSIFIED}, {_SLIDING}
SELECT car_id, make_timestamp(start_ms * 1000) AS window_start,
       make_timestamp((start_ms + 5000) * 1000) AS window_end, mean_speed, readings
FROM means"""

WINDOW_REPORT_SQL = f"""WITH {_CLASSIFIED}, {_SLIDING}
SELECT * FROM reports"""

OVERSPEED_ALERTS_SQL = f"""WITH {_CLASSIFIED}, {_SLIDING}
SELECT * FROM reports WHERE avg_speed > 100.0"""

TUMBLING_AVG_SPEED_SQL = f"""WITH {_CLASSIFIED}, {_TUMBLING}
SELECT * FROM reports"""

SPEED_BAND_COUNTS_SQL = f"""WITH {_CLASSIFIED}, {_SLIDING}
SELECT CASE WHEN avg_speed > 80 AND avg_speed <= 100 THEN '(80,100]'
            WHEN avg_speed > 100 AND avg_speed <= 120 THEN '(100,120]' END AS band,
       CAST(count(*) AS BIGINT) AS reports
FROM reports GROUP BY 1"""


def _time_text(col: str) -> str:
    # JDK timestamp text: fraction without trailing zeros, at least one digit.
    return (f"regexp_replace(strftime({col}, '%Y-%m-%d %H:%M:%S.%f'), '(\\.[0-9]*?)0+$', '\\1')"
            f" || CASE WHEN strftime({col}, '%f') = '000000' THEN '0' ELSE '' END")


EXPORT_ALERTS_SQL = f"""WITH {_CLASSIFIED}, {_SLIDING}
SELECT car_id, window_start,
       '{{"carId":' || to_json(car_id) || ',"avgSpeed":' || CAST(avg_speed AS VARCHAR)
       || ',"start":"' || {_time_text('window_start')} || '","end":"' || {_time_text('window_end')}
       || '"}}' AS payload
FROM reports WHERE avg_speed > 100.0"""

OVERSPEED_ALERT_FILES_SQL = f"""SELECT payload FROM ({EXPORT_ALERTS_SQL})"""

# Alert messages with the first failing check.
_ALERT_CHECKED = r"""
alert_checked AS (
  SELECT topic_partition, msg_offset, broker_time, payload,
    CASE
      WHEN payload IS NULL THEN 'null_payload'
      WHEN NOT coalesce(json_valid(payload), false) OR json_type(payload) <> 'OBJECT' THEN 'not_json_object'
      WHEN coalesce(json_type(payload, '$.carId'), '') <> 'VARCHAR' THEN 'bad_car_id'
      WHEN coalesce(json_type(payload, '$.avgSpeed'), '') NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN 'bad_avg_speed'
      WHEN coalesce(json_type(payload, '$.start'), '') <> 'VARCHAR'
        OR coalesce(json_type(payload, '$.end'), '') <> 'VARCHAR'
        OR NOT regexp_full_match(json_extract_string(payload, '$.start'), '[0-9]{4}-[0-9]{2}-[0-9]{2} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,9})?')
        OR NOT regexp_full_match(json_extract_string(payload, '$.end'), '[0-9]{4}-[0-9]{2}-[0-9]{2} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,9})?')
        OR TRY_CAST(json_extract_string(payload, '$.start') AS TIMESTAMP) IS NULL
        OR TRY_CAST(json_extract_string(payload, '$.end') AS TIMESTAMP) IS NULL THEN 'bad_window'
    END AS reason
  FROM alert_messages
),
alerts AS (
  SELECT topic_partition, msg_offset, timezone('UTC', broker_time) AS broker_time,
         json_extract_string(payload, '$.carId') AS car_id,
         CAST(json_extract(payload, '$.avgSpeed') AS DOUBLE) AS avg_speed,
         CAST(json_extract_string(payload, '$.start') AS TIMESTAMP) AS window_start,
         CAST(json_extract_string(payload, '$.end') AS TIMESTAMP) AS window_end
  FROM alert_checked WHERE reason IS NULL
),
gated AS (
  SELECT * FROM alerts WHERE car_id IN (SELECT car_id FROM fleet_roster)
)"""

INGEST_ALERTS_SQL = f"""WITH {_ALERT_CHECKED}
SELECT * FROM alerts"""

ALERT_REJECTS_SQL = f"""WITH {_ALERT_CHECKED}
SELECT topic_partition, msg_offset, timezone('UTC', broker_time) AS broker_time, payload, reason
FROM alert_checked WHERE reason IS NOT NULL"""

ALERT_DEDUP_SQL = f"""WITH {_ALERT_CHECKED}
SELECT car_id, window_start, window_end, avg_speed, broker_time FROM (
  SELECT *, row_number() OVER (PARTITION BY car_id, window_start
                               ORDER BY broker_time, topic_partition, msg_offset) AS rn
  FROM alerts) WHERE rn = 1"""

SPEED_STATUS_SQL = f"""WITH {_ALERT_CHECKED}
SELECT topic_partition, msg_offset, car_id, avg_speed,
       CASE WHEN avg_speed > 100 THEN 'overspeed' ELSE 'normal' END AS status,
       CASE WHEN avg_speed > 100
            THEN {_time_text('window_start')} || ' - ' || {_time_text('window_end')} || ' 超速'
            ELSE '正常行驶' END AS message
FROM alerts"""

SPEED_BANDS_SQL = f"""WITH {_ALERT_CHECKED}
SELECT topic_partition, msg_offset, car_id, avg_speed,
       CASE WHEN avg_speed > 80 AND avg_speed <= 100 THEN '(80,100]'
            WHEN avg_speed > 100 AND avg_speed <= 120 THEN '(100,120]' END AS band
FROM alerts"""

GAUGE_ZONES_SQL = f"""WITH {_ALERT_CHECKED}
SELECT topic_partition, msg_offset, car_id, avg_speed,
       CASE WHEN avg_speed > 96 THEN 'red' WHEN avg_speed <= 96 THEN 'green' END AS zone
FROM alerts"""

LATEST_SPEED_SQL = f"""WITH {_ALERT_CHECKED}
SELECT car_id, avg_speed, window_start, window_end, broker_time FROM (
  SELECT *, row_number() OVER (PARTITION BY car_id
                               ORDER BY broker_time DESC, topic_partition DESC, msg_offset DESC) AS rn
  FROM alerts) WHERE rn = 1"""

OFF_ROSTER_VEHICLES_SQL = f"""WITH {_ALERT_CHECKED}
SELECT car_id, CAST(count(*) AS BIGINT) AS alerts FROM alerts
WHERE car_id NOT IN (SELECT car_id FROM fleet_roster) GROUP BY car_id"""

FLEET_MEMBERS_SQL = f"""WITH {_ALERT_CHECKED}
SELECT * FROM gated"""

_ALERT_SNAPSHOT = """
latest AS (
  SELECT car_id, avg_speed FROM (
    SELECT *, row_number() OVER (PARTITION BY car_id
                                 ORDER BY broker_time DESC, topic_partition DESC, msg_offset DESC) AS rn
    FROM gated) WHERE rn = 1
),
snapshot AS (
  SELECT f.car_id, coalesce(l.avg_speed, 0.0) AS avg_speed
  FROM fleet_roster f LEFT JOIN latest l ON f.car_id = l.car_id
)"""


def _stats(snapshot: str) -> str:
    return f"""SELECT CAST(count(*) AS BIGINT) AS total_cars,
       CAST(count(*) FILTER (WHERE avg_speed > 100) AS BIGINT) AS overspeed_cars,
       CASE WHEN count(*) > 0 THEN printf('%.2f%%',
         CAST(count(*) FILTER (WHERE avg_speed > 100) AS DOUBLE) / count(*) * 100) END AS overspeed_pct
FROM {snapshot}"""


FLEET_SNAPSHOT_SQL = f"""WITH {_ALERT_CHECKED}, {_ALERT_SNAPSHOT}
SELECT * FROM snapshot"""

FLEET_STATS_SQL = f"""WITH {_ALERT_CHECKED}, {_ALERT_SNAPSHOT}
{_stats('snapshot')}"""

REPORTING_VEHICLES_SQL = f"""WITH {_ALERT_CHECKED}
SELECT car_id, min(broker_time) AS first_seen,
       '车辆-' || CASE WHEN strpos(car_id, 'car') > 0
                      THEN substr(car_id, 1, strpos(car_id, 'car') - 1) || substr(car_id, strpos(car_id, 'car') + 3)
                      ELSE car_id END AS label
FROM gated GROUP BY car_id"""

RECENT_PER_VEHICLE_SQL = f"""WITH {_ALERT_CHECKED}
SELECT car_id, CAST(recency_rank AS INTEGER) AS recency_rank, broker_time, avg_speed,
       window_start, window_end FROM (
  SELECT *, row_number() OVER (PARTITION BY car_id
                               ORDER BY broker_time DESC, topic_partition DESC, msg_offset DESC) AS recency_rank
  FROM gated) WHERE recency_rank <= 30"""

SPEED_SERIES_SQL = f"""WITH {_ALERT_CHECKED}
SELECT car_id, list({{'time': broker_time, 'speed': avg_speed}} ORDER BY recency_rank DESC) AS points FROM (
  SELECT *, row_number() OVER (PARTITION BY car_id
                               ORDER BY broker_time DESC, topic_partition DESC, msg_offset DESC) AS recency_rank
  FROM gated) WHERE recency_rank <= 30 GROUP BY car_id"""

RECENT_HISTORY_SQL = f"""WITH {_ALERT_CHECKED}
SELECT CAST(row_number() OVER (ORDER BY broker_time DESC, topic_partition DESC, msg_offset DESC) AS INTEGER) AS recency_rank,
       broker_time AS received_at, car_id, avg_speed,
       CASE WHEN avg_speed > 100 THEN 'overspeed' ELSE 'normal' END AS status
FROM gated ORDER BY broker_time DESC, topic_partition DESC, msg_offset DESC LIMIT 100"""

HISTORY_FILTER_SQL = f"""SELECT * FROM ({RECENT_HISTORY_SQL})
WHERE car_id = 'car7' AND status = 'overspeed'"""

_REPORT_SNAPSHOT = """
report_latest AS (
  SELECT car_id, avg_speed, window_end FROM (
    SELECT *, row_number() OVER (PARTITION BY car_id ORDER BY window_end DESC) AS rn
    FROM report_feed) WHERE rn = 1
),
report_snapshot AS (
  SELECT f.car_id, coalesce(l.avg_speed, 0.0) AS avg_speed, l.window_end
  FROM fleet_roster f LEFT JOIN report_latest l ON f.car_id = l.car_id
)"""

CURRENT_FLEET_SNAPSHOT_SQL = f"""WITH {_CLASSIFIED}, {_SLIDING},
report_feed AS (SELECT * FROM reports), {_REPORT_SNAPSHOT}
SELECT * FROM report_snapshot"""

CURRENT_FLEET_STATUS_SQL = f"""WITH {_CLASSIFIED}, {_SLIDING},
report_feed AS (SELECT * FROM reports), {_REPORT_SNAPSHOT}
{_stats('report_snapshot')}"""

READINGS_ALERT_FLEET_STATS_SQL = f"""WITH {_CLASSIFIED}, {_SLIDING},
report_feed AS (SELECT * FROM reports WHERE avg_speed > 100.0
                AND car_id IN (SELECT car_id FROM fleet_roster)), {_REPORT_SNAPSHOT}
{_stats('report_snapshot')}"""

READINGS_ALERT_HISTORY_SQL = f"""WITH {_CLASSIFIED}, {_SLIDING}
SELECT CAST(row_number() OVER (ORDER BY window_end DESC, car_id DESC) AS INTEGER) AS recency_rank,
       window_end AS received_at, car_id, avg_speed,
       CASE WHEN avg_speed > 100 THEN 'overspeed' ELSE 'normal' END AS status
FROM reports WHERE avg_speed > 100.0 AND car_id IN (SELECT car_id FROM fleet_roster)
ORDER BY window_end DESC, car_id DESC LIMIT 100"""

# Streaming jobs whose final sink contents are fixed by their input.
TELEMETRY_SOURCE_SQL = """SELECT topic_partition, msg_offset, timezone('UTC', broker_time) AS broker_time, line
FROM reading_lines"""

ALERT_SOURCE_SQL = """SELECT topic_partition, msg_offset, timezone('UTC', broker_time) AS broker_time, payload
FROM alert_messages"""

ALERT_FANOUT_SQL = """SELECT s.sink, topic_partition, msg_offset, payload
FROM alert_messages, (VALUES ('dashboard'), ('archive')) AS s(sink) WHERE payload IS NOT NULL"""


FLEET_STATS_BY_DEPOT_SQL = f"""WITH {_ALERT_CHECKED}, {_ALERT_SNAPSHOT}
SELECT r.depot, CAST(count(*) AS BIGINT) AS total_cars,
       CAST(count(*) FILTER (WHERE s.avg_speed > 100) AS BIGINT) AS overspeed_cars,
       printf('%.2f%%', CAST(count(*) FILTER (WHERE s.avg_speed > 100) AS DOUBLE) / count(*) * 100)
         AS overspeed_pct
FROM snapshot s JOIN fleet_roster r ON s.car_id = r.car_id GROUP BY r.depot"""

VEHICLE_SPEED_SUMMARY_SQL = f"""WITH {_CLASSIFIED}, {_SLIDING},
per_reading AS (
  SELECT car_id, CAST(count(*) AS BIGINT) AS readings, min(event_time) AS first_event,
         max(event_time) AS last_event FROM readings GROUP BY car_id
),
per_window AS (
  SELECT car_id, CAST(count(*) AS BIGINT) AS windows,
         CAST(count(*) FILTER (WHERE avg_speed > 100.0) AS BIGINT) AS speeding_windows,
         max(avg_speed) AS max_avg_speed FROM reports GROUP BY car_id
)
SELECT p.car_id, readings, first_event, last_event, windows, speeding_windows, max_avg_speed
FROM per_reading p JOIN per_window w ON p.car_id = w.car_id"""

# Lateness under a watermark following arrival order: a reading counts in a
# window when the largest event time seen before it is below end + 2 s.
_LATE_PAIRS = """
arrived AS (
  SELECT *, max(ms) OVER (ORDER BY broker_time, topic_partition, msg_offset
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_ms
  FROM readings
),
late_pairs AS (
  SELECT a.*, (a.ms - (((a.ms % 2000) + 2000) % 2000)) - k * 2000 AS start_ms
  FROM arrived a, range(3) AS t(k)
),
late_windows AS (
  SELECT car_id, start_ms,
         CAST(count(*) FILTER (WHERE seen_ms IS NULL OR seen_ms < start_ms + 5000 + 2000) AS BIGINT) AS readings_counted,
         CAST(count(*) FILTER (WHERE seen_ms >= start_ms + 5000 + 2000) AS BIGINT) AS readings_left_out,
         CAST(sum(speed) FILTER (WHERE seen_ms IS NULL OR seen_ms < start_ms + 5000 + 2000) AS DOUBLE)
           / count(*) FILTER (WHERE seen_ms IS NULL OR seen_ms < start_ms + 5000 + 2000) AS mean_speed
  FROM late_pairs WHERE ms < start_ms + 5000 GROUP BY car_id, start_ms
)"""

LATE_DATA_SQL = f"""WITH {_CLASSIFIED}, {_LATE_PAIRS}
SELECT car_id, make_timestamp(start_ms * 1000) AS window_start,
       make_timestamp((start_ms + 5000) * 1000) AS window_end, readings_counted, readings_left_out,
       floor(mean_speed * 100.0 + 0.5) / CAST(100.0 AS DOUBLE) AS avg_speed
FROM late_windows"""

ARRIVAL_ORDER_ALERTS_SQL = f"""WITH {_CLASSIFIED}, {_LATE_PAIRS}
SELECT car_id, floor(mean_speed * 100.0 + 0.5) / CAST(100.0 AS DOUBLE) AS avg_speed,
       make_timestamp(start_ms * 1000) AS window_start,
       make_timestamp((start_ms + 5000) * 1000) AS window_end
FROM late_windows
WHERE readings_counted > 0 AND start_ms + 5000 + 2000 <= (SELECT max(ms) FROM readings)
  AND floor(mean_speed * 100.0 + 0.5) / CAST(100.0 AS DOUBLE) > 100.0"""

# Current status from the windows the detection stream has closed when the
# whole topic arrives at once: window ends at least 2 s below the largest event time.
LIVE_CURRENT_STATUS_SQL = f"""WITH {_CLASSIFIED}, {_SLIDING},
report_feed AS (SELECT * FROM reports
                WHERE epoch_ms(window_end) + 2000 <= (SELECT max(ms) FROM readings)),
{_REPORT_SNAPSHOT}
{_stats('report_snapshot')}"""

VEHICLE_TRIPS_SQL = f"""WITH {_CLASSIFIED},
gaps AS (
  SELECT car_id, ms, speed,
         CASE WHEN ms - lag(ms) OVER by_time > 300000 THEN 1 ELSE 0 END AS starts
  FROM readings WHERE event_time IS NOT NULL
  WINDOW by_time AS (PARTITION BY car_id ORDER BY ms, topic_partition, msg_offset)
),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY car_id ORDER BY ms) AS trip FROM gaps
)
SELECT car_id, make_timestamp(min(ms) * 1000) AS trip_start, make_timestamp(max(ms) * 1000) AS trip_end,
       count(*) AS readings,
       floor(avg(speed) * 100.0 + 0.5) / CAST(100.0 AS DOUBLE) AS avg_speed, max(speed) AS top_speed
FROM numbered GROUP BY car_id, trip"""

SPEEDING_EPISODES_SQL = f"""WITH {_CLASSIFIED}, {_SLIDING},
gaps AS (
  SELECT *, CASE WHEN window_start >= lag(window_end) OVER by_time THEN 1 ELSE 0 END AS starts
  FROM reports WHERE avg_speed > 100.0
  WINDOW by_time AS (PARTITION BY car_id ORDER BY window_start)
),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY car_id ORDER BY window_start) AS episode FROM gaps
)
SELECT car_id, min(window_start) AS episode_start, max(window_end) AS episode_end,
       count(*) AS alerts, max(avg_speed) AS top_speed
FROM numbered GROUP BY car_id, episode"""

DAILY_DEPOT_REPORT_SQL = f"""WITH {_CLASSIFIED}, {_SLIDING},
totals AS (SELECT depot, count(*) AS total_cars FROM fleet_roster GROUP BY depot),
seen AS (
  SELECT CAST(window_start AS DATE) AS day, depot, count(DISTINCT car_id) AS reporting_cars,
         count(DISTINCT CASE WHEN avg_speed > 100.0 THEN car_id END) AS overspeed_cars,
         max(avg_speed) AS top_speed
  FROM reports JOIN fleet_roster USING (car_id) GROUP BY 1, 2
)
SELECT day, seen.depot, total_cars, reporting_cars, overspeed_cars,
       CAST(overspeed_cars AS DOUBLE) / total_cars * 100 AS overspeed_pct, top_speed
FROM seen JOIN totals ON seen.depot IS NOT DISTINCT FROM totals.depot"""

ALERT_CORRECTIONS_SQL = f"""WITH {_CLASSIFIED}, {_SLIDING}, {_LATE_PAIRS},
published AS (
  SELECT car_id, make_timestamp(start_ms * 1000) AS window_start,
         floor(mean_speed * 100.0 + 0.5) / CAST(100.0 AS DOUBLE) AS avg_speed
  FROM late_windows
),
speeds AS (
  SELECT car_id, window_start, window_end,
         CASE WHEN published.avg_speed > 100.0 THEN published.avg_speed END AS published_speed,
         CASE WHEN reports.avg_speed > 100.0 THEN reports.avg_speed END AS full_speed
  FROM reports JOIN published USING (car_id, window_start)
  WHERE epoch_ms(window_end) + 2000 <= (SELECT max(ms) FROM readings)
)
SELECT *, CASE WHEN published_speed IS NULL THEN 'missed' WHEN full_speed IS NULL THEN 'withdrawn'
               ELSE 'changed' END AS change
FROM speeds WHERE published_speed IS DISTINCT FROM full_speed"""

TELEMETRY_ARCHIVE_SQL = f"""WITH {_CLASSIFIED}
SELECT DISTINCT topic_partition, msg_offset, timezone('UTC', broker_time) AS broker_time, car_id, speed,
       acceleration, event_time, CAST(event_time AS DATE) AS event_date
FROM readings"""

WATERMARK_DELAY_REPORT_SQL = f"""WITH {_CLASSIFIED}, {_SLIDING}, {_LATE_PAIRS},
delays AS (SELECT unnest([0, 2, 10, 60, 600, 3600]) AS delay_s),
judged AS (
  SELECT delay_s, topic_partition, msg_offset, ms, broker_time, car_id, speed, start_ms,
         coalesce(seen_ms >= start_ms + 5000 + delay_s * 1000, false) AS late
  FROM late_pairs, delays WHERE ms < start_ms + 5000
),
late_counts AS (
  SELECT delay_s, count(*) FILTER (WHERE late) AS late_readings
  FROM (SELECT delay_s, late, start_ms = min(start_ms) OVER (PARTITION BY delay_s, ms) AS earliest FROM judged)
  WHERE earliest GROUP BY delay_s
),
live AS (
  SELECT * FROM (
    SELECT delay_s, car_id, make_timestamp(start_ms * 1000) AS window_start,
           floor(CAST(sum(speed) AS DOUBLE) / count(*) * 100.0 + 0.5) / CAST(100.0 AS DOUBLE) AS avg_speed
    FROM judged WHERE NOT late GROUP BY delay_s, car_id, start_ms)
  WHERE avg_speed > 100.0
),
complete AS (SELECT delay_s, car_id, window_start, avg_speed FROM reports, delays WHERE avg_speed > 100.0),
compared AS (
  SELECT delay_s, live.avg_speed AS live_speed, complete.avg_speed AS full_speed
  FROM live FULL JOIN complete USING (delay_s, car_id, window_start)
)
SELECT delay_s, coalesce(any_value(late_readings), 0) AS late_readings, count(live_speed) AS live_alerts,
       count(*) FILTER (WHERE live_speed IS NULL AND full_speed IS NOT NULL) AS missed_alerts,
       count(*) FILTER (WHERE full_speed IS NULL AND live_speed IS NOT NULL) AS false_alerts,
       count(*) FILTER (WHERE live_speed <> full_speed) AS changed_alerts
FROM delays LEFT JOIN late_counts USING (delay_s) LEFT JOIN compared USING (delay_s) GROUP BY delay_s"""

# The greatest number of vehicles out is reached when a trip or a day starts.
DEPOT_UTILISATION_SQL = f"""WITH trips AS ({VEHICLE_TRIPS_SQL}),
days AS (
  SELECT depot, CAST(d AS DATE) AS day, greatest(trip_start, d) AS began,
         trip_end AS ended, least(trip_end, d + INTERVAL 1 DAY) AS cut
  FROM (SELECT *, unnest(generate_series(date_trunc('day', trip_start), trip_end, INTERVAL 1 DAY)) AS d
        FROM trips JOIN fleet_roster USING (car_id))
),
moments AS (
  SELECT a.day, a.depot, a.began, count(*) AS cars
  FROM (SELECT DISTINCT day, depot, began FROM days) a
  JOIN days b ON a.day = b.day AND a.depot IS NOT DISTINCT FROM b.depot AND a.began BETWEEN b.began AND b.ended
  GROUP BY ALL
),
peaks AS (
  SELECT day, depot, max(cars) AS peak_cars, arg_min(began, (-cars, began)) AS peak_time
  FROM moments GROUP BY day, depot
),
driven AS (
  SELECT day, depot, CAST(sum(epoch_ms(cut) - epoch_ms(began)) AS DOUBLE) / 3600000 AS driving_hours
  FROM days GROUP BY day, depot
)
SELECT peaks.day, peaks.depot, peak_cars, peak_time, driving_hours
FROM peaks JOIN driven ON peaks.day = driven.day AND peaks.depot IS NOT DISTINCT FROM driven.depot"""

DEVICE_HEALTH_REPORT_SQL = f"""WITH {_CLASSIFIED},
once AS (SELECT DISTINCT * EXCLUDE (f) FROM checked),
valid AS (
  SELECT *, (epoch_us(broker_time) - ms * 1000) / CAST(1000000 AS DOUBLE) AS delay,
         ms < max(ms) OVER (PARTITION BY car_id ORDER BY broker_time, topic_partition, msg_offset
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS older
  FROM once WHERE reason IS NULL
),
sent AS (
  SELECT car_id, count(*) AS records, count(*) - count(DISTINCT line) AS resent,
         count(*) FILTER (WHERE older) AS out_of_order, timezone('UTC', max(broker_time)) AS last_seen,
         quantile_disc(delay, 0.5) AS median_delay_s, quantile_disc(delay, 0.99) AS p99_delay_s
  FROM valid GROUP BY car_id
),
bad AS (SELECT string_split(line, ',')[1] AS car_id, count(*) AS rejected
        FROM once WHERE reason IS NOT NULL GROUP BY 1),
roster AS (SELECT DISTINCT car_id, true AS on_roster FROM fleet_roster)
SELECT car_id, coalesce(on_roster, false) AS on_roster, coalesce(records, 0) AS records,
       coalesce(resent, 0) AS resent, coalesce(rejected, 0) AS rejected,
       coalesce(out_of_order, 0) AS out_of_order, last_seen, median_delay_s, p99_delay_s
FROM roster FULL JOIN sent USING (car_id) LEFT JOIN bad USING (car_id)"""

# The state of every window after each run, and from it the last break and the last change.
ALERT_TABLE_DAILY_SQL = f"""WITH {_CLASSIFIED}, {_SLIDING},
runs AS (SELECT DISTINCT CAST(timezone('UTC', broker_time) AS DATE) AS run FROM reading_lines),
states AS (
  SELECT car_id, start_ms, run,
         floor(CAST(sum(speed) AS DOUBLE) / count(*) * 100.0 + 0.5) / CAST(100.0 AS DOUBLE) AS mean
  FROM windowed JOIN runs ON CAST(timezone('UTC', broker_time) AS DATE) <= run GROUP BY car_id, start_ms, run
),
steps AS (
  SELECT *, CASE WHEN mean > 100.0 THEN mean END AS avg_speed,
         lag(CASE WHEN mean > 100.0 THEN mean END) OVER (PARTITION BY car_id, start_ms ORDER BY run) AS before
  FROM states
)
SELECT car_id, arg_max(mean, run) AS avg_speed, make_timestamp(start_ms * 1000) AS window_start,
       make_timestamp((start_ms + 5000) * 1000) AS window_end,
       max(run) FILTER (WHERE avg_speed IS NOT NULL AND before IS NULL) AS added_on,
       max(run) FILTER (WHERE avg_speed IS DISTINCT FROM before) AS changed_on
FROM steps GROUP BY car_id, start_ms HAVING arg_max(mean, run) > 100.0"""
