"""DuckDB reference queries for the streaming jobs' output after all input is processed."""

from lodgeclime.sql_parts import (
    COMMON_CTES,
    HOTEL_COLUMNS_SQL,
    GEOCODE_QUERY_SQL,
    filled,
    geohash,
    usable,
)

# The stream keeps the first reading to arrive per cell and date, so only these columns are
# deterministic.
ENRICHED_FEED_KEYS_AND_HOTELS = f"""{COMMON_CTES}
SELECT wthr_date, geohash, {HOTEL_COLUMNS_SQL}
FROM (SELECT DISTINCT wthr_date, geohash FROM hashed_feed) LEFT JOIN geocoded USING (geohash)
"""

STREAM_CELL_DAILY_TEMPERATURE = f"""{COMMON_CTES},
timed AS (
    SELECT *, CASE WHEN epoch_us(received_at) < epoch_us(reading_date + 3)
                   THEN avg_tmpr_c END AS on_time
    FROM valid_feed
)
SELECT geohash, reading_date, count(on_time) AS readings,
       count(*) - count(on_time) AS late_readings,
       avg(on_time) AS mean_c, min(on_time) AS min_c, max(on_time) AS max_c
FROM timed GROUP BY ALL
"""

STREAM_HOTEL_LATEST_WEATHER = f"""{COMMON_CTES}
SELECT id, geohash, reading_date, feed_id, received_at, avg_tmpr_c FROM placed JOIN (
    FROM valid_feed
    QUALIFY row_number() OVER (PARTITION BY geohash ORDER BY reading_date DESC, feed_id DESC) = 1
) USING (geohash)
"""

STREAM_TEMPERATURE_SWING_ALERTS = f"""{COMMON_CTES},
latest AS (
    SELECT lat, lng, geohash, reading_date, arg_max(avg_tmpr_c, feed_id) AS value
    FROM valid_feed GROUP BY ALL
),
lodging AS (SELECT geohash, count(*) AS n FROM placed GROUP BY 1)
SELECT lat, lng, b.reading_date, round(b.value - a.value, 1) AS change_c, geohash,
       coalesce(n, 0) AS hotels
FROM latest a JOIN latest b USING (lat, lng, geohash) LEFT JOIN lodging USING (geohash)
WHERE b.reading_date = a.reading_date + 1 AND abs(change_c) >= 6
"""

STREAM_STATION_SESSIONS = f"""{COMMON_CTES},
marked AS (
    SELECT *, epoch_us(received_at) - lag(epoch_us(received_at)) OVER (
        PARTITION BY lat, lng ORDER BY received_at) > 36 * 36e8 AS after_break
    FROM hashed_feed WHERE {usable("lat", "lng")}
),
numbered AS (
    SELECT *,
           count(*) FILTER (after_break) OVER (PARTITION BY lat, lng ORDER BY received_at) AS breaks
    FROM marked
)
SELECT lat, lng, min(received_at) AS first_at, max(received_at) AS last_at, count(*) AS messages
FROM numbered GROUP BY lat, lng, breaks
"""

STREAM_GEOCODE_HOTEL_CHANGES = f"""{COMMON_CTES}
SELECT id, change_id, name, latitude, longitude, {geohash("latitude", "longitude")} AS geohash
FROM {filled("last_changes")} WHERE op <> 'delete'
"""

STREAM_GEOCODER_FAILURE_RATE = """
SELECT to_timestamp((floor(epoch(fetched_at) / 900) - range) * 900) AS window_start,
       count(*) AS calls, count(*) FILTER (status IS DISTINCT FROM 200) AS failed,
       count(*) FILTER (status IN (402, 429)) AS throttled,
       calls >= 5 AND 2 * failed >= calls AS alert
FROM geocoder_replies, range(4) GROUP BY 1
"""

STREAM_GEOCODE_TURNAROUND = f"""
SELECT change_id, id, reply_id,
       (epoch_us(fetched_at) - epoch_us(changed_at)) // 1000000 AS wait_seconds
FROM (SELECT *, {GEOCODE_QUERY_SQL} AS asked FROM hotel_changes
      WHERE op <> 'delete' AND (latitude IS NULL OR longitude IS NULL) AND asked IS NOT NULL)
LEFT JOIN (FROM geocoder_replies WHERE status = 200)
    ON query_text = asked AND fetched_at BETWEEN changed_at AND changed_at + INTERVAL 1 HOUR
QUALIFY row_number() OVER (PARTITION BY change_id ORDER BY fetched_at, reply_id) = 1
"""
