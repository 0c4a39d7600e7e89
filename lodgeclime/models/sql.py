"""DuckDB SQL for the rows that the models score, excluding the predicted columns."""

from lodgeclime.sql_parts import COMMON_CTES, GEOCODE_QUERY_SQL, km, usable

CELL_CLIMATES = f"""{COMMON_CTES}
SELECT geohash, avg(d.mean_c) AS mean_c, stddev_pop(d.mean_c) AS stddev_c
FROM cell_days d GROUP BY 1 HAVING count(*) >= 30
"""

FORECAST_DAYS = f"""{COMMON_CTES}
SELECT geohash, d.reading_date, d.median_c AS actual_c,
       arg_max(b.median_c, b.reading_date) AS previous_c
FROM cell_days d JOIN cell_days b USING (geohash)
WHERE d.reading_date >= DATE '2024-02-01' AND d.reading_date - b.reading_date BETWEEN 1 AND 3
GROUP BY ALL HAVING count(*) = 3
"""

WITHHELD_CELL_DAYS = f"""{COMMON_CTES},
marked AS (
    SELECT *, left(geohash, 2) AS area, right(geohash, 1) IN ('0', '7', 'e', 's') AS withheld
    FROM cell_days
)
SELECT w.geohash, reading_date, w.median_c AS actual_c, avg(t.median_c) AS baseline_c
FROM marked w JOIN marked t USING (area, reading_date) WHERE w.withheld AND NOT t.withheld
GROUP BY ALL
"""

LABELLED_ANSWERS = f"""{COMMON_CTES}
SELECT id, reply_id,
       bool_or({km("latitude", "longitude", "lat", "lng")} <= 1)
           FILTER ({usable("latitude", "longitude")}) AS correct,
       id % 3 = 0 AS held_out
FROM hotels JOIN answers ON query_text = {GEOCODE_QUERY_SQL}
WHERE id IS NOT NULL AND {usable("lat", "lng")} GROUP BY id, reply_id
"""

ESTIMATED_HOTEL_DAYS = f"""{COMMON_CTES}
SELECT id, reading_date FROM placed, (SELECT DISTINCT reading_date FROM valid)
"""
