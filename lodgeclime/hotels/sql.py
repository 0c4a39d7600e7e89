"""What the hotel queries return, stated in DuckDB SQL."""

from lodgeclime.sources.hotel_csv import HEADER
from lodgeclime.sql_parts import (
    COMMON_CTES,
    DECIMAL_PATTERN,
    GEOCODE_QUERY_SQL,
    components,
    geohash,
    km,
    normalize_text,
    number,
    usable,
)

HOTELS_CSV_TYPED_LOAD = f"{COMMON_CTES} FROM csv_hotels"

HOTELS_CSV_TEXT_LOAD = f"""{COMMON_CTES}
SELECT *, {number("latitude")} AS latitude_value, {number("longitude")} AS longitude_value
FROM csv_text
"""

HOTELS_CSV_QUARANTINE = rf"""{COMMON_CTES}
FROM (SELECT file_name, line_no, line_text, CASE
    WHEN file_name NOT IN (SELECT file_name FROM hotel_csv
                           WHERE line_no = 1 AND line_text = '{HEADER}')
        THEN 'bad_header'
    WHEN line_no = 1 THEN NULL
    WHEN line_text = '{HEADER}' THEN 'repeated_header'
    WHEN len(fields) <> 7 THEN 'field_count'
    WHEN NOT regexp_full_match(fields[1], '[+-]?\d+')
         OR fields[1] IS NOT NULL AND try_cast(fields[1] AS BIGINT) IS NULL THEN 'bad_id'
    WHEN NOT regexp_full_match(fields[6], 'NA|{DECIMAL_PATTERN}')
         OR NOT regexp_full_match(fields[7], 'NA|{DECIMAL_PATTERN}') THEN 'bad_number'
    WHEN abs({number("fields[6]")}) > 90 OR abs({number("fields[7]")}) > 180 THEN 'out_of_range'
    END AS reason FROM csv_lines)
WHERE reason IS NOT NULL
"""

HOTELS_MISSING_COORDINATES = f"""
SELECT *, CASE WHEN latitude IS NULL AND longitude IS NULL THEN 'both'
               WHEN latitude IS NULL THEN 'latitude' ELSE 'longitude' END AS lacks,
       {GEOCODE_QUERY_SQL} AS query_text
FROM hotels WHERE latitude IS NULL OR longitude IS NULL
"""

HOTELS_MERGE_COORDINATES = f"""
WITH fixes AS (
    SELECT hotel_id, {number("latitude")} AS lat, {number("longitude")} AS lng FROM coordinate_fixes
    QUALIFY row_number() OVER (PARTITION BY hotel_id ORDER BY fix_id DESC) = 1
)
SELECT hotels.* REPLACE (coalesce(latitude, lat) AS latitude, coalesce(longitude, lng) AS longitude)
FROM hotels LEFT JOIN fixes ON hotel_id = id
"""

HOTELS_GEOHASH = f"""
SELECT id, latitude, longitude, {geohash("latitude", "longitude")} AS geohash,
       {geohash("latitude", "longitude", 7)} AS geohash_7,
       {geohash("latitude", "longitude", 12)} AS geohash_12
FROM hotels
"""

HOTEL_ID_CONFLICTS = """
SELECT id, count(*) AS row_count, count(DISTINCT hotels) AS versions, concat_ws(',',
    CASE WHEN count(DISTINCT [name]) > 1 THEN 'name' END,
    CASE WHEN count(DISTINCT [country]) > 1 THEN 'country' END,
    CASE WHEN count(DISTINCT [city]) > 1 THEN 'city' END,
    CASE WHEN count(DISTINCT [address]) > 1 THEN 'address' END,
    CASE WHEN count(DISTINCT [latitude]) > 1 THEN 'latitude' END,
    CASE WHEN count(DISTINCT [longitude]) > 1 THEN 'longitude' END) AS differing
FROM hotels WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
"""


def _km_to_centre_sql(lat: str, lng: str) -> str:
    return f"CASE WHEN {usable(lat, lng)} THEN {km(lat, lng, 'centre_lat', 'centre_lng')} END"


HOTELS_MISPLACED = f"""{COMMON_CTES}
SELECT id, country, city, latitude, longitude, {_km_to_centre_sql("latitude", "longitude")} AS distance_km,
       CASE WHEN {_km_to_centre_sql("longitude", "latitude")} <= 100 THEN 'swap'
            WHEN {_km_to_centre_sql("latitude", "-longitude")} <= 100 THEN 'negate_longitude'
            WHEN {_km_to_centre_sql("-latitude", "longitude")} <= 100 THEN 'negate_latitude' END AS repair
FROM hotels JOIN centres USING (country, city)
WHERE peers >= 5 AND latitude IS NOT NULL AND longitude IS NOT NULL
      AND coalesce(distance_km > 100, true)
"""

_MATCHING_ROWS_CTE = f"""
WITH named AS (
    SELECT id, latitude, longitude, {normalize_text("name")} AS plain_name FROM hotels
    WHERE {usable("latitude", "longitude")} AND plain_name <> ''
),
near AS MATERIALIZED (
    SELECT a.id AS a, b.id AS b,
           split(a.plain_name, '') AS name_a, split(b.plain_name, '') AS name_b,
           {km("a.latitude", "a.longitude", "b.latitude", "b.longitude")} AS distance_km,
           list_distinct(name_a || name_b) AS letters
    FROM named a JOIN named b ON b.latitude BETWEEN a.latitude - 0.002 AND a.latitude + 0.002
    WHERE a.id <> b.id AND distance_km <= 0.2
),
-- DuckDB counts edits in bytes, so each code point is first replaced by one byte.
matches AS (
    SELECT a, b, distance_km, levenshtein(
        array_to_string([chr(list_position(letters, c)::INT) FOR c IN name_a], ''),
        array_to_string([chr(list_position(letters, c)::INT) FOR c IN name_b], '')) AS edits
    FROM near WHERE edits <= 2
)"""

HOTEL_DUPLICATE_LISTINGS = f"""{_MATCHING_ROWS_CTE}
SELECT a AS id_a, b AS id_b, min(distance_km) AS distance_km, min(edits)::INT AS edits
FROM matches WHERE a < b GROUP BY ALL
"""

HOTEL_DUPLICATE_GROUPS = f"""{_MATCHING_ROWS_CTE}
SELECT id, coalesce(component, id) AS master_id,
       count(*) OVER (PARTITION BY master_id) AS group_size
FROM (SELECT DISTINCT id FROM hotels WHERE id IS NOT NULL)
LEFT JOIN {components("matches")} ON node = id
"""

# Every qualifying pair; the query itself may miss a few.
ALL_HOTEL_TEXT_MATCHES = f"""
WITH texts AS (
    SELECT row_number() OVER () AS row_no, id, latitude, longitude,
           {normalize_text("name || ' ' || address || ' ' || city")} AS text,
           list_distinct([substr(text, n, 3) FOR n IN range(1, length(text) - 1)]) AS grams
    FROM hotels WHERE id IS NOT NULL
),
each_gram AS MATERIALIZED (
    SELECT row_no, id, latitude, longitude, len(grams) AS n, unnest(grams) AS gram FROM texts
),
scored AS (
    SELECT a.id, b.id AS match_id, count(*) / (a.n + b.n - count(*)) AS similarity
    FROM each_gram a JOIN each_gram b USING (gram)
    WHERE (a.latitude IS NULL OR a.longitude IS NULL) AND {usable("b.latitude", "b.longitude")}
    GROUP BY a.row_no, b.row_no, a.id, b.id, a.n, b.n
)
SELECT id, match_id, max(similarity) AS similarity
FROM scored WHERE id <> match_id AND similarity >= 0.75 GROUP BY ALL
"""

HOTELS_APPLY_CHANGES = f"{COMMON_CTES} FROM changed_hotels"

HOTEL_CELL_HISTORY = f"""{COMMON_CTES}
SELECT id, row_number() OVER (PARTITION BY id ORDER BY valid_from NULLS FIRST)::INT AS stay_no,
       geohash, valid_from, valid_to
FROM stays
"""
