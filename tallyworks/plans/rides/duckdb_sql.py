"""DuckDB reference SQL that gives the expected results of the ride queries in tests."""

UNIQUE_RIDES = "(SELECT DISTINCT * FROM rides)"


def _iso_time(column: str) -> str:
    pattern = r"(19|2\d)\d\d-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
    return f"CASE WHEN regexp_full_match({column}, '{pattern}') THEN try_cast({column} AS TIMESTAMP) END"


RIDER_LIST = "SELECT user_uuid, name, surname, is_driver FROM riders"

DRIVER_LIST = "SELECT driver_uuid, name, surname, car_uuid, effective_from, expiry_date FROM drivers"

DRIVERS_AS_USERS = (
    "SELECT driver_uuid AS user_uuid, name, surname, true AS is_driver FROM drivers"
)

ALL_USERS = f"{RIDER_LIST} UNION ALL {DRIVERS_AS_USERS}"

DRIVER_DISTANCE = f"SELECT driver_uuid AS driver_id, sum(distance) AS total_distance FROM {UNIQUE_RIDES} GROUP BY 1"

DRIVER_STATISTICS_REFRESH = (
    f"{DRIVER_DISTANCE} HAVING driver_id IS NOT NULL AND total_distance IS NOT NULL"
)

DRIVER_MONTHLY_STATEMENT = f"""
WITH months AS (
    SELECT driver_uuid, strftime(ride_ts, '%Y-%m') AS ride_month, name, surname, count(*) AS ride_count,
           count(DISTINCT user_uuid) AS rider_count, coalesce(sum(distance), 0) AS total_distance,
           coalesce(sum(price), 0) AS total_price
    FROM {UNIQUE_RIDES} JOIN drivers USING (driver_uuid) GROUP BY 1, 2, 3, 4)
SELECT *, sum(total_distance) OVER (PARTITION BY driver_uuid ORDER BY ride_month) AS distance_to_date FROM months"""

RIDE_ENRICHMENT = f"""
SELECT ride_uuid, user_uuid, driver_uuid, distance, price, drivers.name AS driver_name,
       drivers.surname AS driver_surname, car_uuid, effective_from, expiry_date, riders.name AS user_name,
       riders.surname AS user_surname, is_driver
FROM {UNIQUE_RIDES} JOIN drivers USING (driver_uuid) JOIN riders USING (user_uuid)"""

DRIVER_VALIDITY = f"""
SELECT driver_uuid,
       replace(strftime({_iso_time("effective_from")} + INTERVAL 365 DAY, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '')
           AS computed_expiry,
       computed_expiry = expiry_date AS expiry_matches
FROM drivers"""

RIDES_OUTSIDE_VALIDITY = f"""
WITH validity AS (
    SELECT driver_uuid, {_iso_time("effective_from")} AS begins, {_iso_time("expiry_date")} AS ends FROM drivers)
SELECT ride_uuid, driver_uuid, ride_ts,
       CASE WHEN begins IS NULL OR ends IS NULL THEN 'unknown_validity'
            WHEN ride_ts < begins THEN 'before_start' WHEN ride_ts >= ends THEN 'expired' END AS reason
FROM {UNIQUE_RIDES} JOIN validity USING (driver_uuid) WHERE reason IS NOT NULL"""

RIDE_FARE = f"""
WITH exact AS (
    SELECT ride_uuid,
           CASE WHEN abs(distance) < 1e12 THEN distance::VARCHAR::DECIMAL(34, 21) END AS distance,
           CASE WHEN abs(price) < 1e12 THEN price::VARCHAR::DECIMAL(34, 21) END AS price
    FROM {UNIQUE_RIDES})
SELECT ride_uuid, round(distance * 1.5, 2)::DECIMAL(18, 2) AS fare,
       (round(price, 2) - fare)::DECIMAL(18, 2) AS difference
FROM exact"""

RIDE_QUALITY_AUDIT = """
WITH delivered AS (SELECT *, count(*) AS deliveries FROM rides GROUP BY ALL),
checked AS (
    SELECT ride_uuid, deliveries, unnest([
        CASE WHEN deliveries > 1 THEN 'repeated' END,
        CASE WHEN drivers.driver_uuid IS NULL THEN 'unknown_driver' END,
        CASE WHEN riders.user_uuid IS NULL THEN 'unknown_rider' END,
        CASE WHEN distance IS NULL OR distance < 1 OR distance > 20 THEN 'bad_distance' END,
        CASE WHEN price IS NULL OR price < distance - 0.005 OR price > 3 * distance + 0.005 THEN 'bad_price' END
    ]) AS rule_name
    FROM delivered LEFT JOIN drivers ON drivers.driver_uuid = delivered.driver_uuid
    LEFT JOIN riders ON riders.user_uuid = delivered.user_uuid)
SELECT ride_uuid, rule_name, deliveries FROM checked WHERE rule_name IS NOT NULL"""

DRIVER_FARE_MODEL = f"""
SELECT driver_uuid, count(*) AS ride_count, regr_intercept(price, distance) AS base_fare,
       regr_slope(price, distance) AS rate, base_fare + 10 * rate AS fare_at_10
FROM {UNIQUE_RIDES} WHERE driver_uuid IS NOT NULL AND distance BETWEEN 1 AND 20 AND price BETWEEN 1 AND 60
GROUP BY 1 HAVING count(*) >= 10 AND count(DISTINCT distance) >= 2"""

EXACT_ACTIVE_RIDERS = f"""
WITH days AS (SELECT ride_ts::DATE AS ride_day, count(*) AS ride_count FROM {UNIQUE_RIDES} GROUP BY 1)
SELECT ride_day, ride_count,
       count(DISTINCT user_uuid) FILTER (ride_ts::DATE = ride_day) AS riders_1d,
       count(DISTINCT user_uuid) FILTER (ride_ts::DATE > ride_day - 7) AS riders_7d,
       count(DISTINCT user_uuid) AS riders_28d
FROM days JOIN rides ON ride_ts::DATE BETWEEN ride_day - 27 AND ride_day GROUP BY 1, 2"""

EXACT_DISTANCES = f"""
SELECT driver_uuid, list(distance) AS distances
FROM {UNIQUE_RIDES} WHERE driver_uuid IS NOT NULL AND distance IS NOT NULL GROUP BY 1"""

RIDE_STORE_LOAD = f"""
SELECT 'rides' AS table_name, count(DISTINCT ride_uuid) AS row_count FROM rides
UNION ALL SELECT 'drivers', count(*) FROM drivers
UNION ALL SELECT 'users', count(*) FROM riders
UNION ALL SELECT 'driver_statistics', count(*) FROM ({DRIVER_STATISTICS_REFRESH})"""
