"""Reference SQL (DuckDB dialect) for the trip and regression jobs, over the
raw tables registered as views under their own names. Each statement is a
direct, unoptimised restatement of what its job returns; tests compare them."""

NUMBER = r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?"
TIMESTAMP = r"\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d"


def _num(field: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({field}), '{NUMBER}') THEN try_cast(trim({field}) AS DOUBLE) END"


def _ts(field: str) -> str:
    return f"CASE WHEN regexp_full_match({field}, '{TIMESTAMP}') THEN try_cast({field} AS TIMESTAMP) END"


def _is_num(field: str) -> str:
    return f"coalesce(regexp_full_match(trim({field}), '{NUMBER}'), false)"


CLEAN_RULE = f"(len(f) = 17 AND {_is_num('f[6]')} AND {_is_num('f[12]')} AND {_num('f[6]')} <> 0)"

# Clean trips typed: one row per clean line.
CLEAN_TRIPS_CTE = f"""
WITH fields AS (
    SELECT line_id, file, value, string_split(value, ',') AS f FROM trip_lines
),
trips AS (
    SELECT line_id, file, value, f,
        f[1] AS medallion, f[2] AS hack_license,
        {_ts('f[3]')} AS pickup_datetime, {_ts('f[4]')} AS dropoff_datetime,
        {_num('f[5]')} AS trip_time_in_secs, {_num('f[6]')} AS trip_distance,
        {_num('f[7]')} AS pickup_longitude, {_num('f[8]')} AS pickup_latitude,
        {_num('f[9]')} AS dropoff_longitude, {_num('f[10]')} AS dropoff_latitude,
        f[11] AS payment_type, {_num('f[12]')} AS fare_amount, {_num('f[13]')} AS surcharge,
        {_num('f[14]')} AS mta_tax, {_num('f[15]')} AS tip_amount, {_num('f[16]')} AS tolls_amount,
        {_num('f[17]')} AS total_amount
    FROM fields
    WHERE {CLEAN_RULE}
),
regression AS (
    SELECT * FROM trips WHERE total_amount > 1 AND total_amount < 600
),
earnings AS (
    SELECT hack_license, sum(trip_time_in_secs) / 60.0 AS minutes, sum(total_amount) AS paid
    FROM trips WHERE trip_time_in_secs IS NOT NULL AND total_amount IS NOT NULL
    GROUP BY hack_license
),
driver_days AS (
    SELECT hack_license, CAST(pickup_datetime AS DATE) AS day,
        sum(trip_time_in_secs) / 3600.0 AS hours, sum(trip_distance) AS miles, count(*) AS rides,
        sum(tolls_amount) AS tolls,
        count(*) FILTER (WHERE CAST(pickup_datetime AS TIME) BETWEEN TIME '01:00:00' AND TIME '06:00:00') AS night_rides,
        sum(total_amount) AS total
    FROM regression
    WHERE pickup_datetime IS NOT NULL AND trip_time_in_secs IS NOT NULL AND tolls_amount IS NOT NULL
    GROUP BY hack_license, CAST(pickup_datetime AS DATE)
)
"""

CLEAN_TRIPS = CLEAN_TRIPS_CTE + """
SELECT line_id, medallion, hack_license, pickup_datetime, dropoff_datetime, trip_time_in_secs, trip_distance,
    pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude, payment_type, fare_amount,
    surcharge, mta_tax, tip_amount, tolls_amount, total_amount
FROM trips
"""

TRIP_FIELD_VALIDITY = f"""
WITH fields AS (SELECT line_id, string_split(value, ',') AS f FROM trip_lines)
SELECT line_id, CAST(len(f) AS INTEGER) AS n_fields,
    coalesce({_ts('f[3]')} IS NOT NULL, false) AS pickup_ok,
    {_is_num('f[5]')} AS trip_time_ok, {_is_num('f[6]')} AS distance_ok, {_is_num('f[12]')} AS fare_ok,
    {_is_num('f[16]')} AS tolls_ok, {_is_num('f[17]')} AS total_ok,
    coalesce({CLEAN_RULE}, false) AS is_valid
FROM fields
"""

TRIP_REJECT_REPORT = f"""
WITH fields AS (SELECT file, string_split(value, ',') AS f FROM trip_lines)
SELECT file,
    CASE WHEN len(f) <> 17 THEN 'field_count'
         WHEN NOT {_is_num('f[6]')} THEN 'distance_not_numeric'
         WHEN NOT {_is_num('f[12]')} THEN 'fare_not_numeric'
         WHEN {_num('f[6]')} = 0 THEN 'zero_distance'
         ELSE 'kept' END AS reason,
    count(*) AS lines
FROM fields GROUP BY ALL
"""

REPEATED_TRIP_LINES = """
SELECT value, count(*) AS times, count(DISTINCT file) AS files, min(line_id) AS first_line_id,
    max(line_id) AS last_line_id
FROM trip_lines GROUP BY value HAVING count(*) >= 2
"""

RIDES_PER_TAXI = CLEAN_TRIPS_CTE + "SELECT medallion, count(*) AS rides FROM trips GROUP BY medallion"

DISTINCT_TAXI_DRIVERS = CLEAN_TRIPS_CTE + "SELECT DISTINCT medallion, hack_license FROM trips"

DRIVERS_PER_TAXI = CLEAN_TRIPS_CTE + (
    "SELECT medallion, count(DISTINCT hack_license) AS drivers FROM trips GROUP BY medallion"
)

DRIVER_TOTAL_MINUTES = CLEAN_TRIPS_CTE + """
SELECT hack_license, sum(trip_time_in_secs) / 60.0 AS minutes
FROM trips WHERE trip_time_in_secs IS NOT NULL GROUP BY hack_license
"""

DRIVER_TOTAL_PAID = CLEAN_TRIPS_CTE + """
SELECT hack_license, sum(total_amount) AS paid FROM trips WHERE total_amount IS NOT NULL GROUP BY hack_license
"""

DRIVER_EARNINGS_PER_MINUTE = CLEAN_TRIPS_CTE + """
SELECT hack_license, minutes, paid, paid / minutes AS per_minute FROM earnings WHERE minutes <> 0
"""

TOP_EARNING_DRIVERS = CLEAN_TRIPS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY paid / minutes DESC, hack_license) AS INTEGER) AS rank,
    hack_license, paid / minutes AS per_minute
FROM earnings WHERE minutes <> 0
ORDER BY rank LIMIT 10
"""

TOP_ACTIVE_TAXIS = CLEAN_TRIPS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY count(DISTINCT hack_license) DESC, medallion) AS INTEGER) AS rank,
    medallion, count(DISTINCT hack_license) AS drivers
FROM trips GROUP BY medallion ORDER BY rank LIMIT 10
"""

HIGHEST_MEDALLION_RIDES = CLEAN_TRIPS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY medallion DESC) AS INTEGER) AS rank, medallion, count(*) AS rides
FROM trips GROUP BY medallion ORDER BY rank LIMIT 10
"""

HIGHEST_LICENSE_MINUTES = CLEAN_TRIPS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY hack_license DESC) AS INTEGER) AS rank, hack_license,
    sum(trip_time_in_secs) / 60.0 AS minutes
FROM trips WHERE trip_time_in_secs IS NOT NULL GROUP BY hack_license ORDER BY rank LIMIT 10
"""

HIGHEST_LICENSE_PAID = CLEAN_TRIPS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY hack_license DESC) AS INTEGER) AS rank, hack_license,
    sum(total_amount) AS paid
FROM trips WHERE total_amount IS NOT NULL GROUP BY hack_license ORDER BY rank LIMIT 10
"""

TOP_CLEAN_ROWS = CLEAN_TRIPS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY f DESC) AS INTEGER) AS rank, value
FROM trips ORDER BY rank LIMIT 10
"""

REGRESSION_TRIPS = CLEAN_TRIPS_CTE + "SELECT line_id, trip_distance, fare_amount, total_amount FROM regression"

TRIP_TIME_FEATURES = CLEAN_TRIPS_CTE + """
SELECT line_id, hack_license, CAST(pickup_datetime AS DATE) AS day,
    trip_time_in_secs / 60.0 AS minutes, trip_time_in_secs / 3600.0 AS hours,
    CAST(CAST(pickup_datetime AS TIME) BETWEEN TIME '01:00:00' AND TIME '06:00:00' AS INTEGER) AS is_night
FROM trips WHERE pickup_datetime IS NOT NULL AND trip_time_in_secs IS NOT NULL
"""

DRIVER_DAY_FEATURES = CLEAN_TRIPS_CTE + (
    "SELECT hack_license, day, hours, miles, rides, tolls, night_rides, total FROM driver_days"
)

UPSERT_CLEAN_TRIPS = CLEAN_TRIPS_CTE + """
SELECT medallion, hack_license, pickup_datetime, line_id, trip_distance, fare_amount, trip_time_in_secs,
    tolls_amount, total_amount
FROM trips WHERE pickup_datetime IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY medallion, hack_license, pickup_datetime ORDER BY line_id DESC) = 1
"""

STREAM_CLEAN_TRIPS = CLEAN_TRIPS_CTE + """
SELECT line_id, medallion, hack_license, pickup_datetime, trip_time_in_secs, trip_distance, fare_amount,
    tolls_amount, total_amount
FROM trips
"""

INPUT_LINE_COUNTS = """
SELECT 'trip_lines' AS table_name, count(*) AS lines FROM trip_lines
UNION ALL SELECT 'page_lines', count(*) FROM page_lines
UNION ALL SELECT 'category_lines', count(*) FROM category_lines
UNION ALL SELECT 'train_lines', count(*) FROM train_lines
UNION ALL SELECT 'test_lines', count(*) FROM test_lines
"""

REGRESSION_MOMENTS = CLEAN_TRIPS_CTE + """
SELECT count(*) AS n, sum(trip_distance) AS sum_x, sum(fare_amount) AS sum_y,
    sum(trip_distance * fare_amount) AS sum_xy, sum(trip_distance * trip_distance) AS sum_xx,
    sum(fare_amount * fare_amount) AS sum_yy
FROM regression
"""

FIT_FARE_DISTANCE_OLS = CLEAN_TRIPS_CTE + """
, m AS (
    SELECT count(*) AS n, sum(trip_distance) AS sx, sum(fare_amount) AS sy,
        sum(trip_distance * fare_amount) AS sxy, sum(trip_distance * trip_distance) AS sxx
    FROM regression
)
SELECT n,
    CASE WHEN n = 0 OR n * sxx - sx * sx = 0 THEN NULL ELSE (n * sxy - sx * sy) / (n * sxx - sx * sx) END AS slope,
    CASE WHEN n = 0 OR n * sxx - sx * sx = 0 THEN NULL ELSE (sxx * sy - sx * sxy) / (n * sxx - sx * sx) END
        AS intercept
FROM m
"""

DRIVER_SHIFTS = CLEAN_TRIPS_CTE + """
, used AS (
    SELECT line_id, hack_license, pickup_datetime AS s, greatest(pickup_datetime, dropoff_datetime) AS e, total_amount
    FROM trips WHERE pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL AND total_amount IS NOT NULL
),
flagged AS (
    SELECT *, CASE WHEN s <= max(e) OVER (PARTITION BY hack_license ORDER BY s, line_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + INTERVAL 8 HOUR THEN 0 ELSE 1 END AS opens
    FROM used
),
numbered AS (
    SELECT *, sum(opens) OVER (PARTITION BY hack_license ORDER BY s, line_id ROWS UNBOUNDED PRECEDING) AS nth
    FROM flagged
)
SELECT hack_license, min(s) AS shift_start, max(e) AS shift_end, count(*) AS trips,
    sum(epoch(e) - epoch(s)) / 60.0 AS ride_minutes, sum(total_amount) AS paid,
    sum(total_amount) / nullif((epoch(max(e)) - epoch(min(s))) / 3600.0, 0) AS per_hour
FROM numbered GROUP BY hack_license, nth
"""

PICKUP_HOT_SPOTS = CLEAN_TRIPS_CTE + """
, places AS (
    SELECT pickup_datetime AS pickup, try_cast(trim(f[7]) AS DECIMAL(30, 20)) AS lon, try_cast(trim(f[8]) AS DECIMAL(30, 20)) AS lat
    FROM trips
),
cells AS (
    SELECT CAST(isodow(pickup) AS INTEGER) AS weekday, CAST(hour(pickup) AS INTEGER) AS hour,
        CAST(floor(lon * 100) AS INTEGER) AS cell_lon, CAST(floor(lat * 100) AS INTEGER) AS cell_lat, count(*) AS pickups
    FROM places
    WHERE pickup IS NOT NULL AND lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90 AND NOT (lon = 0 AND lat = 0)
    GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY weekday, hour ORDER BY pickups DESC, cell_lon, cell_lat) AS rank FROM cells
)
SELECT weekday, hour, rank, cell_lon, cell_lat, pickups FROM ranked WHERE rank <= 5
"""

# Every pair of trips of one owner is compared.
OVERLAPPING_TRIPS = CLEAN_TRIPS_CTE + """
, once AS (
    SELECT min(line_id) AS line_id, medallion, hack_license, pickup_datetime AS s, dropoff_datetime AS e
    FROM trips WHERE dropoff_datetime > pickup_datetime
    GROUP BY value, medallion, hack_license, s, e
),
taxi AS (
    SELECT a.line_id, count(*) AS n FROM once a JOIN once b
    ON a.medallion = b.medallion AND a.line_id <> b.line_id AND a.s < b.e AND b.s < a.e GROUP BY a.line_id
),
driver AS (
    SELECT a.line_id, count(*) AS n FROM once a JOIN once b
    ON a.hack_license = b.hack_license AND a.line_id <> b.line_id AND a.s < b.e AND b.s < a.e GROUP BY a.line_id
)
SELECT line_id, medallion, hack_license, coalesce(taxi.n, 0) AS taxi_overlaps, coalesce(driver.n, 0) AS driver_overlaps
FROM once LEFT JOIN taxi USING (line_id) LEFT JOIN driver USING (line_id)
WHERE taxi.n > 0 OR driver.n > 0
"""

# Shifts of the trips that were received within a week of their pickup.
STREAM_DRIVER_SHIFTS = CLEAN_TRIPS_CTE + """
, used AS (
    SELECT t.line_id, hack_license, pickup_datetime AS s, greatest(pickup_datetime, dropoff_datetime) AS e, total_amount
    FROM trips t JOIN trip_lines l ON t.line_id = l.line_id
    WHERE pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL AND total_amount IS NOT NULL
        AND l.received_at <= pickup_datetime + INTERVAL 7 DAY
),
flagged AS (
    SELECT *, CASE WHEN s <= max(e) OVER (PARTITION BY hack_license ORDER BY s, line_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + INTERVAL 8 HOUR THEN 0 ELSE 1 END AS opens
    FROM used
),
numbered AS (
    SELECT *, sum(opens) OVER (PARTITION BY hack_license ORDER BY s, line_id ROWS UNBOUNDED PRECEDING) AS nth
    FROM flagged
)
SELECT hack_license, min(s) AS shift_start, max(e) AS shift_end, count(*) AS trips, sum(total_amount) AS paid,
    sum(total_amount) / nullif((epoch(max(e)) - epoch(min(s))) / 3600.0, 0) AS per_hour,
    (SELECT max(received_at) FROM trip_lines) > max(e) + INTERVAL 176 HOUR AS closed
FROM numbered GROUP BY hack_license, nth
"""

NEXT_PASSENGER_WAIT = CLEAN_TRIPS_CTE + """
, once AS (
    SELECT min(line_id) AS line_id, any_value(hack_license) AS d, any_value(pickup_datetime) AS s, any_value(dropoff_datetime) AS e,
        any_value(total_amount) AS total, any_value(try_cast(trim(f[9]) AS DECIMAL(30, 20))) AS lon,
        any_value(try_cast(trim(f[10]) AS DECIMAL(30, 20))) AS lat
    FROM trips WHERE dropoff_datetime > pickup_datetime AND total_amount IS NOT NULL GROUP BY value
),
following AS (
    SELECT a.lon, a.lat, a.e AS dropped, b.s, b.e, b.total FROM once a JOIN once b ON a.d = b.d AND b.s >= a.e
    QUALIFY row_number() OVER (PARTITION BY a.line_id ORDER BY b.s, b.line_id) = 1
)
SELECT CAST(floor(lon * 100) AS INTEGER) AS cell_lon, CAST(floor(lat * 100) AS INTEGER) AS cell_lat, CAST(hour(dropped) AS INTEGER) AS hour,
    count(*) AS waits, median(epoch(s) - epoch(dropped)) / 60 AS median_wait, sum(total) / (sum(epoch(e) - epoch(dropped)) / 60) AS per_minute
FROM following
WHERE s <= dropped + INTERVAL 8 HOUR AND lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90 AND NOT (lon = 0 AND lat = 0)
GROUP BY ALL
"""
