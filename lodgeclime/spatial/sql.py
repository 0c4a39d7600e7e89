"""Brute-force DuckDB SQL reference implementations of the spatial queries."""

from lodgeclime.sql_parts import (
    COMMON_CTES,
    components,
    grid_index,
    grid_to_geohash,
    km,
)

_NEIGHBOUR_OFFSETS_CTE = """steps AS (
    FROM range(-1, 2) across(east), range(-1, 2) up(north) WHERE east <> 0 OR north <> 0
)"""
_STATIONS_CTE = (
    "stations AS (SELECT DISTINCT lat, lng, geohash AS station_cell FROM valid)"
)
_STATION_DISTANCE_KM = km("latitude", "longitude", "lat", "lng")
_HOTEL_DISTANCE_KM = km("a.latitude", "a.longitude", "b.latitude", "b.longitude")

GEOHASH_CELL_GEOMETRY = f"""
WITH {_NEIGHBOUR_OFFSETS_CTE},
cells AS (
    SELECT DISTINCT {grid_index("lng", 360)} AS x, {grid_index("lat", 180)} AS y
    FROM (SELECT lat, lng FROM weather UNION SELECT latitude, longitude FROM hotels)
),
beside AS (
    SELECT x, y, {grid_to_geohash("(x + east + 1024) % 1024", "y + north")} AS neighbour
    FROM cells, steps WHERE x IS NOT NULL AND y + north BETWEEN 0 AND 1023
)
SELECT {grid_to_geohash("x", "y")} AS geohash,
       y * 180 / 1024 - 90 AS south, (y + 1) * 180 / 1024 - 90 AS north,
       x * 360 / 1024 - 180 AS west, (x + 1) * 360 / 1024 - 180 AS east,
       (south + north) / 2 AS centre_lat, (west + east) / 2 AS centre_lng, neighbours
FROM (SELECT x, y, list_sort(list(neighbour)) AS neighbours FROM beside GROUP BY ALL)
"""

HOTEL_WEATHER_NEIGHBOUR_FALLBACK = f"""{COMMON_CTES}, {_NEIGHBOUR_OFFSETS_CTE},
borrowed AS (
    SELECT (x + east + 1024) % 1024 AS x, y + north AS y, reading_date,
           avg(mean_c) AS mean_c, count(*)::INT AS cells_used
    FROM cell_days, steps GROUP BY 1, 2, 3
)
SELECT id, reading_date, geohash, origin, mean_c, cells_used FROM placed JOIN (
    SELECT *, 'neighbours' AS origin FROM borrowed ANTI JOIN cell_days USING (x, y, reading_date)
    UNION ALL SELECT x, y, reading_date, mean_c, 1, 'own' FROM cell_days) USING (x, y)
"""

HOTEL_NEAREST_STATION = f"""{COMMON_CTES}, {_STATIONS_CTE},
closest AS (
    SELECT id,
           min({{km: {_STATION_DISTANCE_KM}, lat: lat, lng: lng, is_same: geohash = station_cell}}) AS best
    FROM placed, stations GROUP BY id
)
SELECT id, best.lat AS station_lat, best.lng AS station_lng, best.km AS distance_km,
       best.is_same AS same_cell
FROM placed LEFT JOIN closest USING (id)
"""

HOTEL_DISTANCE_WEIGHTED_TEMPERATURE = f"""{COMMON_CTES}, {_STATIONS_CTE},
chosen AS (
    SELECT id, lat, lng, {_STATION_DISTANCE_KM} AS km, 1 / pow(greatest(km, 0.1), 2) AS weight
    FROM placed JOIN stations ON lat BETWEEN latitude - 0.5 AND latitude + 0.5 WHERE km <= 50
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY km, lat, lng) <= 4
)
SELECT id, reading_date, count(*)::INT AS stations, sum(weight * mean_c) / sum(weight) AS estimate_c
FROM chosen JOIN station_days USING (lat, lng) GROUP BY ALL
"""

HOTEL_NEAREST_HOTELS = f"""{COMMON_CTES},
near AS (
    SELECT a.id, b.id AS neighbour_id, {_HOTEL_DISTANCE_KM} AS distance_km
    FROM placed a JOIN placed b ON b.latitude BETWEEN a.latitude - 0.02 AND a.latitude + 0.02
    WHERE a.id <> b.id AND distance_km <= 2
)
SELECT id,
       row_number() OVER (PARTITION BY id ORDER BY distance_km, neighbour_id)::INT AS neighbour_no,
       neighbour_id, distance_km
FROM near QUALIFY neighbour_no <= 5
"""

HOTEL_DENSITY_DISTRICTS = f"""{COMMON_CTES},
near AS MATERIALIZED (
    SELECT a.id AS a, b.id AS b
    FROM placed a JOIN placed b ON b.latitude BETWEEN a.latitude - 0.005 AND a.latitude + 0.005
    WHERE {_HOTEL_DISTANCE_KM} <= 0.5
),
cores AS (SELECT a FROM near GROUP BY a HAVING count(*) >= 5),
links AS MATERIALIZED (FROM near WHERE a IN (FROM cores) AND b IN (FROM cores))
SELECT a AS id,
       CASE WHEN count(*) >= 5 THEN 'core' WHEN count(component) > 0 THEN 'border'
            ELSE 'isolated' END AS kind,
       min(component) AS district_id
FROM near LEFT JOIN {components("links")} ON node = b GROUP BY a
"""

CELLS_WITHOUT_STATION = f"""{COMMON_CTES}, {_STATIONS_CTE},
unserved AS (
    SELECT geohash, count(*) AS hotels, (y + 5e-1) * 180 / 1024 - 90 AS latitude,
           (x + 5e-1) * 360 / 1024 - 180 AS longitude
    FROM placed ANTI JOIN stations ON geohash = station_cell GROUP BY geohash, x, y
),
closest AS (
    SELECT geohash, min({{km: {_STATION_DISTANCE_KM}, lat: lat, lng: lng}}) AS best
    FROM unserved, stations GROUP BY geohash
)
SELECT geohash, hotels, best.lat AS station_lat, best.lng AS station_lng, best.km AS distance_km
FROM unserved LEFT JOIN closest USING (geohash)
"""
