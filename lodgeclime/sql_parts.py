"""Shared pieces of the DuckDB statements in the `sql` modules.

Those statements say what each query returns in the plainest way, with no regard for speed, and the
tests compare the two. They read the input tables as views under their own names.
"""

from lodgeclime.functions.geohash import ALPHABET

READING_COLUMNS_SQL = "lng, lat, avg_tmpr_f, avg_tmpr_c, wthr_date, year, month, day"
HOTEL_COLUMNS_SQL = "id, name, country, city, address, latitude, longitude"
GEOCODE_QUERY_SQL = "address || ', ' || city || ', ' || country"
DECIMAL_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"

# Which reading of a cell and date is kept is an open choice that SQL can't state. A statement that
# depends on it reads the choice from this view, whose rows the tests first check for validity.
CHOSEN_READINGS_TABLE = "chosen_readings"


def in_range(value: str, low: int, high: int) -> str:
    """False for null and NaN. Parquet's statistics leave NaN out, so BETWEEN alone lets it by."""
    return f"coalesce(isfinite({value}) AND {value} BETWEEN {low} AND {high}, false)"


def usable(lat: str, lng: str) -> str:
    return f"({in_range(lat, -90, 90)} AND {in_range(lng, -180, 180)} AND ({lat} <> 0 OR {lng} <> 0))"


def km(lat_a: str, lng_a: str, lat_b: str, lng_b: str) -> str:
    return f"""(2 * 6371 * asin(least(1, sqrt(pow(sin(radians({lat_b} - ({lat_a})) / 2), 2)
        + cos(radians({lat_a})) * cos(radians({lat_b}))
          * pow(sin(radians({lng_b} - ({lng_a})) / 2), 2)))))"""


def grid_index(degrees: str, span: int, bits: int = 10) -> str:
    parts = 1 << bits
    index = f"ceil({degrees} / ({span}e0 / {parts})) + {parts // 2 - 1}"
    clamped = f"least(greatest({index}, 0), {parts - 1})"
    return f"(CASE WHEN NOT isnan({degrees}) THEN {clamped} END)::BIGINT"


def grid_to_geohash(column: str, row: str, length: int = 4) -> str:
    """The geohash of a grid column and row: their bits in turn, five to a digit."""
    widths = [(5 * length + 1) // 2, 5 * length // 2]
    bit = f"""CASE WHEN b % 2 = 0 THEN place.x >> ({widths[0] - 1} - b // 2)
                   ELSE place.y >> ({widths[1] - 1} - b // 2) END & 1"""
    digit = f"list_sum([({bit}) << (4 - b % 5) FOR b IN range(5 * d, 5 * d + 5)])::INT"
    text = f"array_to_string([substr('{ALPHABET}', {digit} + 1, 1) FOR d IN range({length})], '')"
    return f"[{text} FOR place IN [{{x: {column}, y: {row}}}] IF place.x + place.y IS NOT NULL][1]"


def geohash(lat: str, lng: str, length: int = 4) -> str:
    column = grid_index(lng, 360, (5 * length + 1) // 2)
    return grid_to_geohash(column, grid_index(lat, 180, 5 * length // 2), length)


def parse_iso_date(text: str) -> str:
    return rf"""CASE WHEN regexp_full_match({text}, '\d{{4}}-\d\d-\d\d') AND {text} >= '0001'
                     THEN try_cast({text} AS DATE) END"""


def number(text: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({text}), '{DECIMAL_PATTERN}') THEN trim({text})::DOUBLE END"


def json_number(json: str, path: str) -> str:
    return f"""CASE WHEN json_type({json}, '{path}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                    THEN json_extract({json}, '{path}')::DOUBLE END"""


def normalize_text(text: str) -> str:
    return rf"trim(regexp_replace(lower(nfc_normalize({text})), '[\s\v\x85\pZ]+', ' ', 'g'))"


def nearest_rank_percentile(value: str, percent: int) -> str:
    """An aggregate: the value at rank ceil(percent% of the count)."""
    return f"list_sort(list({value}))[(count(*) * {percent} + 99) // 100]"


def join_readings_to_hotels(readings: str, hotels: str, extra: str = "") -> str:
    """Readings with a geohash, left-joined to the hotels of their cell."""
    return f"""SELECT {READING_COLUMNS_SQL}, geohash, {HOTEL_COLUMNS_SQL} {extra} FROM {readings} LEFT JOIN
        (SELECT COLUMNS(lambda name: name <> 'geohash'),
                {geohash("latitude", "longitude")} AS geohash FROM {hotels})
        USING (geohash)"""


def filled(hotels: str) -> str:
    """Rows with their null coordinates replaced from the lookup."""
    return f"""(SELECT h.* REPLACE (coalesce(latitude, lat) AS latitude,
                                   coalesce(longitude, lng) AS longitude)
                FROM {hotels} h LEFT JOIN answers ON query_text = {GEOCODE_QUERY_SQL})"""


_CSV_FIELD_PATTERN = r'"(?:[^"\\]|\\.)*"|[^,]*'

# Named subqueries that every statement starts with; unused ones cost nothing.
COMMON_CTES = rf"""
WITH hashed_weather AS (SELECT *, {geohash("lat", "lng")} AS geohash FROM weather),
hashed_feed AS (SELECT DISTINCT *, {geohash("lat", "lng")} AS geohash FROM weather_feed),
hashed_hotels AS (SELECT *, {geohash("latitude", "longitude")} AS geohash FROM hotels),
kept AS (SELECT DISTINCT wthr_date, geohash FROM hashed_weather),
valid AS (
    SELECT *, {parse_iso_date("wthr_date")} AS reading_date,
           {grid_index("lng", 360)} AS x, {grid_index("lat", 180)} AS y
    FROM hashed_weather
    WHERE {usable("lat", "lng")} AND {in_range("avg_tmpr_c", -90, 60)} AND reading_date IS NOT NULL
),
valid_feed AS (
    SELECT *, {parse_iso_date("wthr_date")} AS reading_date FROM hashed_feed
    WHERE {usable("lat", "lng")} AND {in_range("avg_tmpr_c", -90, 60)} AND reading_date IS NOT NULL
),
cell_days AS (
    SELECT geohash, x, y, reading_date, strftime(reading_date, '%Y-%m') AS year_month,
           count(*) AS readings, avg(avg_tmpr_c) AS mean_c, min(avg_tmpr_c) AS min_c,
           max(avg_tmpr_c) AS max_c, {nearest_rank_percentile("avg_tmpr_c", 50)} AS median_c
    FROM valid GROUP BY ALL
),
station_days AS (
    SELECT lat, lng, geohash, reading_date, avg(avg_tmpr_c) AS mean_c,
           {nearest_rank_percentile("avg_tmpr_c", 50)} AS station_c
    FROM valid GROUP BY ALL
),
placed AS (
    SELECT id, latitude, longitude, geohash,
           {grid_index("longitude", 360)} AS x, {grid_index("latitude", 180)} AS y
    FROM hashed_hotels WHERE id IS NOT NULL AND {usable("latitude", "longitude")}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY latitude, longitude) = 1
),
centres AS (
    SELECT country, city, count(*) AS peers, {nearest_rank_percentile("latitude", 50)} AS centre_lat,
           {nearest_rank_percentile("longitude", 50)} AS centre_lng
    FROM hotels WHERE {usable("latitude", "longitude")} GROUP BY ALL
),
parsed AS (
    SELECT *, {json_number("results", "$[0].geometry.lat")} AS lat,
           {json_number("results", "$[0].geometry.lng")} AS lng
    FROM (SELECT *, CASE WHEN status = 200 AND json_type(try_cast(body AS JSON)) = 'ARRAY'
                         THEN try_cast(body AS JSON) END AS results
          FROM geocoder_replies)
),
answers AS (
    FROM parsed WHERE status = 200
    QUALIFY row_number() OVER (PARTITION BY query_text ORDER BY reply_id DESC) = 1
),
geocoded AS (SELECT *, {geohash("latitude", "longitude")} AS geohash FROM {filled("hotels")}),
last_changes AS (
    FROM hotel_changes
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1
),
changed_hotels AS (
    SELECT *, NULL::BIGINT AS change_id FROM hotels ANTI JOIN last_changes USING (id)
    UNION ALL SELECT {HOTEL_COLUMNS_SQL}, change_id FROM last_changes WHERE op <> 'delete'
),
places AS (
    SELECT id, NULL::TIMESTAMPTZ AS valid_from, geohash FROM placed
    UNION ALL
    SELECT id, changed_at, CASE WHEN op <> 'delete' AND {usable("latitude", "longitude")}
                                THEN {geohash("latitude", "longitude")} END
    FROM hotel_changes
    QUALIFY row_number() OVER (PARTITION BY id, changed_at ORDER BY change_id DESC) = 1
),
stays AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from NULLS FIRST) AS valid_to
    FROM (FROM places QUALIFY geohash IS DISTINCT FROM
                              lag(geohash) OVER (PARTITION BY id ORDER BY valid_from NULLS FIRST))
    QUALIFY geohash IS NOT NULL
),
csv_lines AS (
    SELECT *, [nullif(CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '\"', '"')
                           ELSE field END, '')
               FOR field IN regexp_extract_all(',' || line_text, ',({_CSV_FIELD_PATTERN})', 1)] AS fields
    FROM hotel_csv WHERE trim(line_text) <> ''
),
csv_named_text AS (
    SELECT fields[1] AS id, fields[2] AS name, fields[3] AS country, fields[4] AS city,
           fields[5] AS address, fields[6] AS latitude, fields[7] AS longitude, file_name
    FROM csv_lines WHERE line_no <> 1
),
csv_text AS (SELECT {HOTEL_COLUMNS_SQL} FROM csv_named_text),
csv_named_hotels AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(id, '[+-]?\d+') THEN try_cast(id AS BIGINT) END AS id,
        try_cast(latitude AS DOUBLE) AS latitude, try_cast(longitude AS DOUBLE) AS longitude)
    FROM csv_named_text
),
csv_hotels AS (SELECT {HOTEL_COLUMNS_SQL} FROM csv_named_hotels)"""


def components(links: str) -> str:
    """Each `node` of a table of links (a, b), given both ways, with the least node it reaches."""
    return f"""(WITH RECURSIVE reach(node, component) AS (
            SELECT a, a FROM {links} GROUP BY a HAVING a <= min(b)
            UNION SELECT b, component FROM reach JOIN {links} ON a = node WHERE b > component)
        SELECT node, min(component) AS component FROM reach GROUP BY node)"""
