"""Reference implementations of the weather queries in DuckDB SQL."""

from lodgeclime.sql_parts import (
    COMMON_CTES,
    READING_COLUMNS_SQL,
    nearest_rank_percentile,
    km,
    parse_iso_date,
    usable,
    in_range,
)

WEATHER_PARTITIONED_STORE = """
SELECT year, month, day, count(*) AS readings, count(DISTINCT wthr_date) AS dates,
       min(wthr_date) AS first_date, max(wthr_date) AS last_date,
       count(*) FILTER (lat IS NULL OR lng IS NULL OR isnan(lat) OR isnan(lng)) AS without_position
FROM weather GROUP BY ALL
"""

_MEASURED = parse_iso_date("wthr_date")
_CONVERTED = "((avg_tmpr_f - 32) / 18e-1)"
_SPELLINGS = [
    "%Y-%m-%d",
    "%Y/%m/%d",
    "%d.%m.%Y",
    "%Y-%m-%d %H:%M:%S",
    "%Y-%m-%dT%H:%M:%S",
]
_SPELLED = ", ".join(f"strftime(parsed, '{date_format}')" for date_format in _SPELLINGS)
_REASON = f"""CASE
    WHEN NOT {usable("lat", "lng")} THEN 'position'
    WHEN {_MEASURED} IS NULL THEN 'date'
    WHEN NOT {in_range("avg_tmpr_c", -90, 60)} THEN 'temperature'
    WHEN isnan(avg_tmpr_f) OR abs({_CONVERTED} - avg_tmpr_c) > 2e-1 THEN 'units'
    WHEN [year, month, day]
         IS DISTINCT FROM [year({_MEASURED}), month({_MEASURED}), day({_MEASURED})] THEN 'folder'
END"""

WEATHER_VALIDATE_AND_QUARANTINE = f"""
SELECT *, {_REASON} AS reason FROM weather WHERE reason IS NOT NULL
"""

WEATHER_REPAIR_QUARANTINED = f"""
WITH respelled AS (
    SELECT *, [parsed FOR parsed IN [try_strptime(wthr_date, {_SPELLINGS})]
               IF year(parsed) > 0 AND wthr_date IN ({_SPELLED})][1] AS measured
    FROM ({WEATHER_VALIDATE_AND_QUARANTINE})
),
mended AS (
    SELECT * EXCLUDE (measured) REPLACE (
        coalesce(strftime(measured, '%Y-%m-%d'), wthr_date) AS wthr_date,
        coalesce(year(measured), year)::INT AS year,
        coalesce(month(measured), month)::INT AS month,
        coalesce(day(measured), day)::INT AS day,
        CASE WHEN (NOT {in_range("avg_tmpr_c", -90, 60)} OR avg_tmpr_c = avg_tmpr_f)
                  AND {in_range(_CONVERTED, -90, 60)}
             THEN round({_CONVERTED}, 1) ELSE avg_tmpr_c END AS avg_tmpr_c)
    FROM respelled
)
SELECT *, {_REASON} AS still_wrong FROM mended
"""

WEATHER_FEED_UPSERT = f"""
WITH newest AS (
    SELECT {READING_COLUMNS_SQL}, feed_id FROM weather_feed
    WHERE NOT isnan(lat) AND NOT isnan(lng) AND wthr_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY lat, lng, wthr_date ORDER BY feed_id DESC) = 1
)
FROM newest UNION ALL SELECT *, NULL FROM weather ANTI JOIN newest USING (lat, lng, wthr_date)
"""

WEATHER_FEED_LATENESS = f"""
WITH messages AS (
    SELECT feed_id, {parse_iso_date("wthr_date")} AS reading_date, received_at, count(*) AS deliveries
    FROM weather_feed GROUP BY ALL
),
delays AS (SELECT *, (epoch_us(received_at) - epoch_us(reading_date)) / 36e8 AS delay FROM messages)
SELECT reading_date, count(*) AS messages, sum(deliveries - 1)::BIGINT AS redeliveries,
       count(*) FILTER (delay >= 72) AS late_messages, {nearest_rank_percentile("delay", 50)} AS median_hours,
       {nearest_rank_percentile("delay", 95)} AS p95_hours, max(delay) AS max_hours
FROM delays WHERE reading_date IS NOT NULL GROUP BY 1
"""

WEATHER_CENTRAL_READING = f"""{COMMON_CTES}
SELECT geohash, reading_date, lat, lng, avg_tmpr_c,
       {km("lat", "lng", "(y + 5e-1) * 180 / 1024 - 90", "(x + 5e-1) * 360 / 1024 - 180")}
           AS distance_km
FROM valid QUALIFY row_number() OVER (
    PARTITION BY geohash, reading_date ORDER BY distance_km, lat, lng, avg_tmpr_c) = 1
"""

CELL_DAILY_TEMPERATURE = f"""{COMMON_CTES}
SELECT geohash, reading_date, count(*) AS readings, count(DISTINCT (lat, lng)) AS stations,
       avg(avg_tmpr_c) AS mean_c, min(avg_tmpr_c) AS min_c, max(avg_tmpr_c) AS max_c,
       {nearest_rank_percentile("avg_tmpr_c", 50)} AS median_c, stddev_pop(avg_tmpr_c) AS stddev_c
FROM valid GROUP BY ALL
"""

CELL_GAP_FILL = f"""{COMMON_CTES},
calendar AS (
    SELECT geohash,
           unnest(generate_series(min(reading_date), max(reading_date),
                                  INTERVAL 1 DAY))::DATE AS today
    FROM cell_days GROUP BY 1
)
SELECT c.geohash, today AS reading_date,
       a.mean_c + (b.mean_c - a.mean_c) * (today - a.reading_date)
           / greatest(b.reading_date - a.reading_date, 1) AS mean_c,
       greatest(b.reading_date - a.reading_date - 1, 0)::INT AS gap_days
FROM calendar c
ASOF JOIN cell_days a ON a.geohash = c.geohash AND today >= a.reading_date
ASOF JOIN cell_days b ON b.geohash = c.geohash AND today <= b.reading_date
"""

CELL_TEMPERATURE_ANOMALIES = f"""{COMMON_CTES}
SELECT d.geohash, d.reading_date, d.median_c, count(b.median_c)::INT AS baseline_days,
       CASE WHEN baseline_days >= 7 THEN avg(b.median_c) END AS baseline_c,
       d.median_c - baseline_c AS anomaly_c,
       CASE WHEN min(b.median_c) < max(b.median_c) THEN anomaly_c / stddev_samp(b.median_c) END
           AS z_score
FROM cell_days d
LEFT JOIN cell_days b ON b.geohash = d.geohash AND d.reading_date - b.reading_date BETWEEN 1 AND 14
GROUP BY 1, 2, 3
"""

STATION_OUTLIERS = f"""{COMMON_CTES},
cells AS (
    SELECT geohash, reading_date, count(*) AS stations, {nearest_rank_percentile("station_c", 50)} AS cell_c
    FROM station_days GROUP BY ALL
)
SELECT lat, lng, reading_date, geohash, stations, station_c, cell_c,
       round(station_c - cell_c, 1) AS deviation_c
FROM station_days JOIN cells USING (geohash, reading_date)
WHERE stations >= 5 AND abs(deviation_c) > 6
"""

STUCK_SENSORS = f"""{COMMON_CTES},
uniform AS (
    SELECT lat, lng, reading_date, min(avg_tmpr_c) AS stuck_c
    FROM valid GROUP BY ALL HAVING count(DISTINCT avg_tmpr_c) = 1
),
marked AS (
    SELECT *, CASE WHEN (reading_date - 1, stuck_c) IS DISTINCT FROM
                        lag((reading_date, stuck_c))
                            OVER (PARTITION BY lat, lng ORDER BY reading_date)
                   THEN reading_date END AS opened
    FROM uniform
),
runs AS (
    SELECT *, max(opened) OVER (PARTITION BY lat, lng ORDER BY reading_date) AS first_date
    FROM marked
)
SELECT lat, lng, first_date, max(reading_date) AS last_date, count(*)::INT AS days, stuck_c
FROM runs GROUP BY ALL HAVING count(*) >= 5
"""

STATION_CALIBRATION = f"""{COMMON_CTES},
points AS (
    SELECT s.lat, s.lng, s.reading_date, s.station_c AS y, avg(o.station_c) AS x
    FROM station_days s JOIN station_days o USING (geohash, reading_date)
    WHERE (s.lat, s.lng) <> (o.lat, o.lng) GROUP BY ALL HAVING count(*) >= 2
),
lines AS (
    SELECT lat, lng, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
    FROM points GROUP BY ALL HAVING count(*) >= 14 AND var_pop(x) > 0.01
)
SELECT lat, lng, count(*)::INT AS days, slope, intercept,
       sqrt(avg(pow(y - intercept - slope * x, 2))) AS rmse, avg(y - x) AS bias_c
FROM points JOIN lines USING (lat, lng) GROUP BY ALL
"""

# The exact counts that `approx_distinct_stations` estimates.
EXACT_DISTINCT_STATIONS = f"""{COMMON_CTES}
SELECT area, year_month, count(*) AS readings, count(DISTINCT (lat, lng)) AS stations
FROM (SELECT left(geohash, 2) AS area, lat, lng,
             unnest([strftime(reading_date, '%Y-%m'), 'all']) AS year_month FROM valid)
GROUP BY ALL
"""

# The sorted values from which `approx_temperature_quantiles` selects its quantiles.
SORTED_CELL_TEMPERATURES = f"""{COMMON_CTES}
SELECT geohash, list_sort(list(avg_tmpr_c)) AS temperatures FROM valid GROUP BY 1
"""
