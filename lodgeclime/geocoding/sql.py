"""Reference implementations of the geocoding queries in DuckDB SQL."""

from lodgeclime.sql_parts import (
    COMMON_CTES,
    GEOCODE_QUERY_SQL,
    nearest_rank_percentile,
    geohash,
    json_number,
    km,
    normalize_text,
    number,
    usable,
)

_MISSING_COORDINATE = "(latitude IS NULL OR longitude IS NULL)"

_UNANSWERED_CTE = f"""unanswered AS (
    SELECT query_text, count(*) AS hotel_rows
    FROM (SELECT {GEOCODE_QUERY_SQL} AS query_text FROM hotels WHERE {_MISSING_COORDINATE})
    ANTI JOIN answers USING (query_text) WHERE query_text IS NOT NULL GROUP BY 1
)"""

GEOCODE_MISSING_HOTELS = f"""{COMMON_CTES}
SELECT id, lat AS geocoded_latitude, lng AS geocoded_longitude
FROM hotels LEFT JOIN answers ON query_text = {GEOCODE_QUERY_SQL} WHERE {_MISSING_COORDINATE}
"""

HOTELS_GEOCODE_AND_FILL = f"""{COMMON_CTES}
SELECT h.* REPLACE (coalesce(h.latitude, lat) AS latitude, coalesce(h.longitude, lng) AS longitude),
       CASE WHEN h.latitude + h.longitude IS NOT NULL THEN 'own'
            WHEN {GEOCODE_QUERY_SQL} IS NULL THEN 'no_query'
            WHEN coalesce(h.latitude, lat) + coalesce(h.longitude, lng) IS NULL THEN 'miss'
            ELSE 'filled' END AS geocode_status
FROM hotels h LEFT JOIN answers ON query_text = {GEOCODE_QUERY_SQL}
"""

HOTEL_BY_ID = f"""{COMMON_CTES}
SELECT id, latitude, longitude FROM geocoded WHERE id = (SELECT min(id) FROM hotels WHERE {_MISSING_COORDINATE})
ORDER BY latitude NULLS LAST, longitude NULLS LAST LIMIT 1
"""

GEOCODE_REPLY_FIRST_RESULT = f"""{COMMON_CTES}
SELECT reply_id,
       CASE WHEN status IS DISTINCT FROM 200 THEN 'failed'
            WHEN parsed.results IS NULL THEN 'malformed'
            WHEN json_array_length(parsed.results) = 0 THEN 'empty'
            WHEN lat IS NULL OR lng IS NULL THEN 'incomplete' ELSE 'ok' END AS outcome,
       json_array_length(parsed.results)::INT AS results, lat, lng
FROM parsed
"""

GEOCODE_REQUEST_LIST = f"""{COMMON_CTES}, {_UNANSWERED_CTE}
SELECT query_text, hotel_rows, count(reply_id) AS failed_calls, max(fetched_at) AS last_tried_at
FROM unanswered LEFT JOIN geocoder_replies USING (query_text) GROUP BY ALL
"""

GEOCODE_LOOSE_MATCH = f"""{COMMON_CTES}, {_UNANSWERED_CTE}
SELECT u.query_text, reply_id, lat, lng, hotel_rows
FROM unanswered u JOIN answers a ON {normalize_text("u.query_text")} = {normalize_text("a.query_text")}
QUALIFY row_number() OVER (PARTITION BY u.query_text ORDER BY reply_id DESC) = 1
"""

HOTELS_CITY_FALLBACK = f"""{COMMON_CTES}
SELECT id, name, country, city, address, coalesce(latitude, centre_lat) AS latitude,
       coalesce(longitude, centre_lng) AS longitude, coalesce(peers, 0) AS peers
FROM (FROM geocoded WHERE {_MISSING_COORDINATE}) LEFT JOIN centres USING (country, city)
"""

GAZETTEER_UPSERT = f"""{COMMON_CTES}
SELECT query_text, reply_id, fetched_at, lat, lng,
       min(fetched_at) OVER (PARTITION BY query_text) AS first_fetched_at
FROM parsed WHERE lat IS NOT NULL AND lng IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY query_text ORDER BY reply_id DESC) = 1
"""

GEOCODE_AMBIGUOUS_REPLIES = f"""{COMMON_CTES},
listed AS (
    SELECT reply_id, query_text, unnest(results::JSON[]) AS result,
           generate_subscripts(results::JSON[], 1) AS rank_no
    FROM parsed
),
candidates AS (
    SELECT reply_id, query_text, rank_no, {json_number("result", "$.confidence")} AS confidence,
           {json_number("result", "$.geometry.lat")} AS lat,
           {json_number("result", "$.geometry.lng")} AS lng,
           first(lat) OVER in_order AS first_lat, first(lng) OVER in_order AS first_lng
    FROM listed WHERE {usable("lat", "lng")}
    WINDOW in_order AS (PARTITION BY reply_id ORDER BY rank_no)
)
SELECT reply_id, query_text, count(*)::INT AS candidates, count(DISTINCT geohash)::INT AS cells,
       max({km("first_lat", "first_lng", "lat", "lng")}) AS farthest_km,
       first(rank_no ORDER BY confidence DESC NULLS LAST, rank_no)::INT AS best_rank
FROM (SELECT *, {geohash("lat", "lng")} AS geohash FROM candidates)
GROUP BY reply_id, query_text HAVING cells > 1
"""

GEOCODE_ACCURACY_BY_COUNTRY = f"""{COMMON_CTES},
compared AS (
    SELECT country, {km("latitude", "longitude", "lat", "lng")} AS km,
           geohash = {geohash("lat", "lng")} AS is_same
    FROM hashed_hotels JOIN answers ON query_text = {GEOCODE_QUERY_SQL}
    WHERE {usable("latitude", "longitude")} AND {usable("lat", "lng")}
)
SELECT country, count(*) AS compared, count(*) FILTER (is_same) AS same_cell,
       {nearest_rank_percentile("km", 50)} AS median_km, {nearest_rank_percentile("km", 90)} AS p90_km, max(km) AS max_km
FROM compared GROUP BY 1
"""

GEOCODE_SHARED_POINTS = f"""{COMMON_CTES}
SELECT lat, lng, count(*) AS addresses, min(query_text) AS first_query_text,
       count(*) FILTER (json_extract_string(results, '$[0].components.kind') = 'city') AS town_level
FROM answers WHERE lat IS NOT NULL AND lng IS NOT NULL GROUP BY ALL HAVING count(*) >= 3
"""

GEOCODER_DAILY_USAGE = """
WITH calls AS (
    SELECT *, status IS DISTINCT FROM 200 AS has_failed,
           lag(has_failed) OVER earlier
               AND fetched_at <= lag(fetched_at) OVER earlier + INTERVAL 60 SECONDS AS is_retry,
           bool_or(status = 200) OVER earlier AS is_wasted
    FROM geocoder_replies
    WINDOW earlier AS (PARTITION BY query_text ORDER BY fetched_at, reply_id
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT make_timestamp(epoch_us(fetched_at))::DATE AS call_date, count(*) AS calls,
       count(DISTINCT query_text) AS addresses, count(*) FILTER (has_failed) AS failed,
       count(*) FILTER (is_retry) AS retries, count(*) FILTER (is_wasted) AS wasted
FROM calls GROUP BY 1
"""

GEOCODE_ANSWER_DRIFT = f"""{COMMON_CTES},
located AS (
    SELECT *, {geohash("lat", "lng")} AS geohash FROM parsed WHERE {usable("lat", "lng")}
)
SELECT b.reply_id, query_text, a.reply_id AS previous_reply_id, a.geohash AS previous_geohash,
       b.geohash, {km("a.lat", "a.lng", "b.lat", "b.lng")} AS moved_km
FROM located a JOIN located b USING (query_text) WHERE a.reply_id < b.reply_id
QUALIFY a.reply_id = max(a.reply_id) OVER (PARTITION BY b.reply_id) AND a.geohash <> b.geohash
"""

HOTELS_FILL_BY_ID = f"""{COMMON_CTES},
chosen AS (
    SELECT id, lat, lng FROM hotels JOIN answers ON query_text = {GEOCODE_QUERY_SQL} WHERE {_MISSING_COORDINATE}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY (lat IS NULL)::INT + (lng IS NULL)::INT,
                                                        lat NULLS FIRST, lng NULLS FIRST) = 1
)
SELECT hotels.* REPLACE (coalesce(latitude, lat) AS latitude, coalesce(longitude, lng) AS longitude)
FROM hotels LEFT JOIN chosen USING (id)
"""

HOTELS_BEST_POSITION = f"""{COMMON_CTES},
fixes AS (
    SELECT hotel_id, {number("latitude")} AS fix_lat, {number("longitude")} AS fix_lng
    FROM coordinate_fixes QUALIFY row_number() OVER (PARTITION BY hotel_id ORDER BY fix_id DESC) = 1
),
chosen AS (
    SELECT *, [
        offer FOR offer IN [
            (latitude, longitude, 'own'), (longitude, latitude, 'swap'),
            (latitude, -longitude, 'negate_longitude'), (-latitude, longitude, 'negate_latitude'),
            (fix_lat, fix_lng, 'fix'), (lat, lng, 'geocoded'),
            (latitude, longitude, 'unconfirmed'), (centre_lat, centre_lng, 'city_centre')]
        IF {usable("offer[1]", "offer[2]")} AND (offer[3] = 'unconfirmed' OR CASE
            WHEN peers IS NULL THEN offer[3] IN ('own', 'fix', 'geocoded')
            ELSE {km("offer[1]", "offer[2]", "centre_lat", "centre_lng")} <= 100 END)
    ][1] AS best
    FROM hotels LEFT JOIN (FROM centres WHERE peers >= 5) USING (country, city)
    LEFT JOIN fixes ON hotel_id = id LEFT JOIN answers ON query_text = {GEOCODE_QUERY_SQL}
)
SELECT id, name, country, city, address,
       best[1] AS latitude, best[2] AS longitude, best[3] AS source
FROM chosen
"""
