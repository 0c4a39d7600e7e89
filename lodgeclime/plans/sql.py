"""Reference implementations of the enrichment queries in DuckDB SQL."""

from lodgeclime import schemas
from lodgeclime.sql_parts import (
    CHOSEN_READINGS_TABLE,
    COMMON_CTES,
    READING_COLUMNS_SQL,
    filled,
    geohash,
    join_readings_to_hotels,
    usable,
    in_range,
)

ENRICH_WEATHER_WITH_HOTELS = f"{COMMON_CTES} {join_readings_to_hotels(CHOSEN_READINGS_TABLE, filled('csv_hotels'))}"

ENRICH_IN_SAVED_STAGES = (
    f"{COMMON_CTES} {join_readings_to_hotels(CHOSEN_READINGS_TABLE, 'geocoded')}"
)

ENRICHED_CELL_EXTRACT = f"{COMMON_CTES} {join_readings_to_hotels(CHOSEN_READINGS_TABLE, 'geocoded')} WHERE geohash = 'g0pz'"

WEATHER_HOTELS_JOIN = (
    f"{COMMON_CTES} {join_readings_to_hotels(CHOSEN_READINGS_TABLE, 'hotels')}"
)

WEATHER_GEOHASH = f"{COMMON_CTES} FROM hashed_weather"

WEATHER_ONE_PER_CELL_DAY = f"{COMMON_CTES} FROM {CHOSEN_READINGS_TABLE}"

ENRICH_ACCEPTANCE_CHECKS = f"""{COMMON_CTES}
SELECT *, missing_after = 0 AS all_located FROM (SELECT
    (SELECT count(*) FROM hotels) AS hotel_rows,
    (SELECT count(*) FROM weather) AS weather_rows,
    (SELECT count(*) FROM hotels WHERE latitude IS NULL OR longitude IS NULL) AS missing_before,
    (SELECT count(*) FROM geocoded WHERE latitude IS NULL OR longitude IS NULL) AS missing_after,
    (SELECT count(*) FROM kept) AS kept_readings,
    (SELECT count(*) FROM kept LEFT JOIN geocoded USING (geohash)) AS saved_rows)
"""

ENRICH_AUDIT_AND_PUBLISH = f"""{COMMON_CTES},
located AS (
    SELECT *, latitude IS NULL OR longitude IS NULL AS lacks,
           {geohash("latitude", "longitude")} AS geohash
    FROM {filled("csv_named_hotels")}
),
per_file AS (
    SELECT file_name, count(*) AS hotel_rows, count(*) FILTER (lacks) AS missing_after,
           count(*) FILTER (NOT lacks AND dates IS NULL) AS without_weather, sum(dates) AS matches
    FROM located LEFT JOIN (SELECT geohash, count(*) AS dates FROM kept GROUP BY 1) USING (geohash)
    GROUP BY 1
)
SELECT file_name, coalesce(hotel_rows, 0) AS hotel_rows,
       (SELECT count(*) FROM csv_named_hotels h WHERE h.file_name = files.file_name
        AND (latitude IS NULL OR longitude IS NULL)) AS missing_before,
       coalesce(missing_after, 0) AS missing_after, coalesce(without_weather, 0) AS without_weather,
       coalesce(matches, 0)::BIGINT AS joined_rows,
       (SELECT count(*) FROM kept LEFT JOIN located USING (geohash)) AS output_rows,
       (SELECT 10 * count(*) FILTER (lacks) <= count(*) FROM located) AS published
FROM (SELECT DISTINCT file_name FROM hotel_csv) files LEFT JOIN per_file USING (file_name)
"""

_REFRESHED = f"""{COMMON_CTES},
refreshed AS (
    FROM (SELECT {READING_COLUMNS_SQL}, geohash, feed_id FROM hashed_feed
          UNION ALL SELECT {READING_COLUMNS_SQL}, geohash, NULL FROM {CHOSEN_READINGS_TABLE})
    QUALIFY row_number() OVER (PARTITION BY wthr_date, geohash ORDER BY feed_id DESC NULLS LAST) = 1
)
"""

ENRICH_REFRESH_TOUCHED_DAYS = _REFRESHED + join_readings_to_hotels(
    "refreshed", "hotels", ", feed_id"
)

ENRICH_KEEP_CURRENT = _REFRESHED + join_readings_to_hotels(
    "refreshed", filled("changed_hotels"), ", feed_id, change_id"
)

ENRICH_AFTER_HOTEL_CHANGES = f"""{COMMON_CTES},
dates AS (SELECT DISTINCT geohash, wthr_date FROM hashed_weather),
earlier AS (SELECT id, geohash FROM hashed_hotels WHERE id IS NOT NULL),
later AS (
    SELECT id, {geohash("latitude", "longitude")} AS geohash
    FROM changed_hotels WHERE id IS NOT NULL
)
SELECT id, geohash, wthr_date, change FROM dates JOIN (
    SELECT *, 'added' AS change FROM (FROM later EXCEPT FROM earlier)
    UNION ALL SELECT *, 'removed' FROM (FROM earlier EXCEPT FROM later)) USING (geohash)
"""

ENRICH_WITH_HOTEL_LISTS = f"""{COMMON_CTES},
lists AS (
    SELECT geohash, list_sort(list(DISTINCT id)) AS ids
    FROM geocoded WHERE id IS NOT NULL GROUP BY 1
)
SELECT kept.*, coalesce(ids, []) AS hotel_ids, len(hotel_ids)::INT AS hotel_count
FROM {CHOSEN_READINGS_TABLE} kept LEFT JOIN lists USING (geohash)
"""

ENRICHED_ROWS_PER_GEOHASH = f"""{COMMON_CTES}
SELECT geohash, readings, dates, coalesce(n, 0) AS hotel_rows, dates * coalesce(n, 1) AS result_rows
FROM (SELECT geohash, count(*) AS readings, count(DISTINCT [wthr_date]) AS dates
      FROM hashed_weather GROUP BY 1)
LEFT JOIN (SELECT geohash, count(*) AS n FROM geocoded GROUP BY 1) USING (geohash)
"""

GEOHASH_LENGTH_TRADEOFF = f"""
WITH lengths AS (SELECT range::INT AS geohash_length FROM range(1, 8)),
pairs AS (
    SELECT DISTINCT geohash_length, wthr_date, left(finest, geohash_length) AS geohash
    FROM (SELECT wthr_date, {geohash("lat", "lng", 7)} AS finest FROM weather), lengths
),
cells AS (SELECT geohash_length, geohash, count(*) AS dates FROM pairs GROUP BY ALL),
lodging AS (
    SELECT geohash_length, left(finest, geohash_length) AS geohash, count(*) AS n
    FROM (SELECT {geohash("latitude", "longitude", 7)} AS finest FROM hotels), lengths GROUP BY ALL
)
SELECT geohash_length, count(geohash) AS weather_cells,
       coalesce(sum(dates), 0)::BIGINT AS kept_readings,
       coalesce(sum(n), 0)::BIGINT AS matched_hotels,
       coalesce(sum(dates * coalesce(n, 1)), 0)::BIGINT AS result_rows
FROM lengths LEFT JOIN cells USING (geohash_length)
LEFT JOIN lodging USING (geohash_length, geohash)
GROUP BY 1
"""

APPROX_ENRICHED_SIZE = f"""{COMMON_CTES}
SELECT (SELECT count(*) FROM weather) AS weather_rows,
       (SELECT count(*) FROM kept) AS kept_readings,
       (SELECT count(*) FROM kept LEFT JOIN hashed_hotels USING (geohash)) AS result_rows
"""

APPROX_HEAVY_CELLS = f"""{COMMON_CTES}
SELECT geohash, count(*) AS estimated_rows FROM hashed_weather WHERE geohash IS NOT NULL GROUP BY 1
HAVING count(*) >= 75e-4 * (SELECT count(geohash) FROM hashed_weather)
"""

ADAPTIVE_GEOHASH_CELLS = f"""
WITH counted AS (
    SELECT finest, left(finest, range) AS geohash,
           count(*) OVER (PARTITION BY geohash) AS hotel_rows
    FROM (SELECT {geohash("latitude", "longitude", 9)} AS finest
          FROM hotels WHERE {usable("latitude", "longitude")}), range(4, 10)
)
SELECT DISTINCT geohash, hotel_rows, hotel_rows > 25 AS overfull
FROM counted WHERE hotel_rows <= 25 OR length(geohash) = 9
QUALIFY row_number() OVER (PARTITION BY finest ORDER BY length(geohash)) = 1
"""

INPUT_COLUMN_PROFILE = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{field.name}' AS column_name, count(*) AS row_count,
               count(*) - count({field.name}) AS nulls,
               count(*) FILTER (CASE typeof({field.name})
                   WHEN 'DOUBLE' THEN {field.name}::VARCHAR LIKE '%nan'
                   ELSE {field.name}::VARCHAR = '' END) AS blanks
        FROM {table}"""
    for table in ("hotels", "weather")
    for field in schemas.TABLES[table]
)

KEPT_READING_ERROR = f"""{COMMON_CTES},
errors AS (
    SELECT reading_date,
           CASE WHEN {in_range("avg_tmpr_c", -90, 60)} THEN abs(avg_tmpr_c - median_c) END AS error
    FROM {CHOSEN_READINGS_TABLE} JOIN cell_days USING (geohash) WHERE wthr_date = reading_date::VARCHAR
)
SELECT reading_date, count(*) AS cells, count(*) - count(error) AS unsound_picks,
       avg(error) AS mean_error_c, max(error) AS max_error_c
FROM errors GROUP BY 1
"""
