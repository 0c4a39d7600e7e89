"""Reference implementations of the climate reports in DuckDB SQL."""

from lodgeclime.sql_parts import COMMON_CTES, components, usable

HOTEL_WEATHER_COVERAGE = f"""{COMMON_CTES},
period AS (
    SELECT min(reading_date) AS opens, max(reading_date) AS closes,
           coalesce(closes - opens + 1, 0) AS span
    FROM cell_days
),
cells AS (
    SELECT geohash, count(*) AS covered,
           list_sort(list(reading_date) || [min(opens) - 1, min(closes) + 1]) AS marks
    FROM cell_days, period GROUP BY 1
)
SELECT id, geohash, coalesce(covered, 0)::INT AS days_covered,
       (span - days_covered)::INT AS days_missing,
       coalesce(list_max([marks[n + 1] - marks[n] - 1 FOR n IN range(1, len(marks))]), span)::INT
           AS longest_gap
FROM geocoded LEFT JOIN cells USING (geohash), period
"""

HOTEL_MONTHLY_CLIMATE = f"""{COMMON_CTES}
SELECT id, geohash, year_month, count(*)::INT AS days, avg(d.mean_c) AS mean_c,
       min(d.mean_c) AS min_c, max(d.mean_c) AS max_c,
       sum(greatest(18 - d.mean_c, 0)) AS heating_degree_days,
       sum(greatest(d.mean_c - 18, 0)) AS cooling_degree_days
FROM (SELECT DISTINCT id, geohash FROM geocoded WHERE id IS NOT NULL)
JOIN cell_days d USING (geohash)
GROUP BY ALL
"""

TOP_HOTELS_BY_TEMPERATURE_RANGE = f"""{COMMON_CTES},
located AS (
    SELECT country, id, geohash FROM hashed_hotels
    WHERE country IS NOT NULL AND id IS NOT NULL AND {usable("latitude", "longitude")}
    QUALIFY row_number() OVER (PARTITION BY country, id ORDER BY latitude, longitude) = 1
),
ranges AS (
    SELECT geohash, year_month, min(median_c) AS min_c, max(median_c) AS max_c,
           round(max(median_c) - min(median_c), 1) AS range_c
    FROM cell_days GROUP BY ALL
)
SELECT country, year_month,
       row_number() OVER (PARTITION BY country, year_month
                          ORDER BY range_c DESC, id)::INT AS rank_no,
       id, geohash, min_c, max_c, range_c
FROM located JOIN ranges USING (geohash) QUALIFY rank_no <= 10
"""

HOTEL_WEATHER_AS_OF = f"""{COMMON_CTES}
SELECT id, reading_date, geohash, readings, mean_c FROM stays JOIN cell_days USING (geohash)
WHERE coalesce(epoch_us(valid_from) <= epoch_us(reading_date), true)
      AND coalesce(epoch_us(reading_date) < epoch_us(valid_to), true)
"""

CITY_DAILY_WEATHER = f"""{COMMON_CTES},
city_cells AS (
    SELECT country, city, geohash, list(id) AS ids
    FROM geocoded WHERE country IS NOT NULL AND city IS NOT NULL GROUP BY ALL
)
SELECT country, city, reading_date, count(*) AS cells,
       list_unique(flatten(list(ids)))::BIGINT AS hotels,
       avg(mean_c) AS mean_c, min(min_c) AS min_c, max(max_c) AS max_c
FROM city_cells JOIN cell_days USING (geohash) GROUP BY ALL
"""

HOTEL_DAYS_BY_TEMPERATURE_BAND = f"""{COMMON_CTES}
SELECT ['city', 'country', NULL, 'all'][grouping(country, city) + 1] AS grain, country, city,
       count(*) FILTER (median_c < 0) AS frost_days,
       count(*) FILTER (median_c >= 0 AND median_c < 10) AS cold_days,
       count(*) FILTER (median_c >= 10 AND median_c < 20) AS mild_days,
       count(*) FILTER (median_c >= 20 AND median_c < 30) AS warm_days,
       count(*) FILTER (median_c >= 30) AS hot_days
FROM (SELECT DISTINCT id, country, city, geohash FROM hashed_hotels
      WHERE id IS NOT NULL AND {usable("latitude", "longitude")})
JOIN cell_days USING (geohash) GROUP BY ROLLUP (country, city)
"""

GEOHASH_TEMPERATURE_PYRAMID = f"""{COMMON_CTES},
lodging AS (SELECT left(geohash, range) AS area, count(*) AS n FROM placed, range(5) GROUP BY 1)
SELECT area, year_month, sum(readings)::BIGINT AS readings, count(*) AS cell_days,
       avg(mean_c) AS mean_c, min(min_c) AS min_c, max(max_c) AS max_c, coalesce(n, 0) AS hotels
FROM (SELECT *, left(geohash, range) AS area FROM cell_days, range(5))
LEFT JOIN lodging USING (area)
GROUP BY ALL
"""

HOTEL_FROST_SPELLS = f"""{COMMON_CTES},
frosty AS (
    SELECT *,
           reading_date - row_number() OVER (PARTITION BY geohash ORDER BY reading_date)::INT AS run
    FROM cell_days WHERE median_c < 0
)
SELECT id, min(reading_date) AS first_date, max(reading_date) AS last_date, count(*)::INT AS days,
       min(median_c) AS coldest_c,
       first(reading_date ORDER BY median_c, reading_date) AS coldest_date
FROM placed JOIN frosty USING (geohash) GROUP BY id, run HAVING count(*) >= 3
"""

FROST_EVENTS = f"""{COMMON_CTES},
frosty AS MATERIALIZED (
    SELECT geohash, x, y, reading_date, min(avg_tmpr_c) AS min_c,
           row_number() OVER (ORDER BY reading_date, geohash) AS node
    FROM valid GROUP BY 1, 2, 3, 4 HAVING 2 * count(*) FILTER (avg_tmpr_c < 0) >= count(*)
),
steps(east, north, later) AS (
    VALUES (0, 0, 0), (1, 0, 0), (1023, 0, 0), (0, 1, 0), (0, -1, 0), (0, 0, 1), (0, 0, -1)
),
links AS MATERIALIZED (
    SELECT a, node AS b FROM frosty JOIN (
        SELECT node AS a, (x + east) % 1024 AS x, y + north AS y,
               reading_date + later AS reading_date
        FROM frosty, steps) USING (x, y, reading_date)
),
members AS MATERIALIZED (FROM frosty JOIN {components("links")} USING (node)),
reached AS (
    SELECT component, count(DISTINCT id) AS n
    FROM members LEFT JOIN placed USING (geohash) GROUP BY 1
)
SELECT min(reading_date) AS first_date, arg_min(geohash, node) AS first_cell,
       max(reading_date) AS last_date, count(DISTINCT geohash) AS cells, count(*) AS cell_days,
       min(min_c) AS coldest_c, min(n) AS hotels
FROM members JOIN reached USING (component) GROUP BY component
"""
