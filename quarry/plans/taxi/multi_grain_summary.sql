WITH base AS (
  SELECT CAST(pickup_datetime AT TIME ZONE 'UTC' AS DATE) AS pickup_date, pickup_datetime, dropoff_datetime, vendor_id,
         coalesce(passenger_count, 0) AS passenger_count, trip_distance, rate_code, store_and_fwd_flag, payment_type,
         fare_amount, total_amount, tip_amount, pickup_location_id, dropoff_location_id,
         CAST(hour(pickup_datetime AT TIME ZONE 'UTC') AS INTEGER) AS pickup_hour,
         CAST(dayofweek(pickup_datetime AT TIME ZONE 'UTC') + 1 AS INTEGER) AS pickup_weekday,
         CAST(floor((epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 1000000) AS BIGINT) AS duration_seconds
  FROM taxi_trips
  WHERE pickup_datetime >= TIMESTAMPTZ '2022-01-01 00:00:00+00' AND pickup_datetime < TIMESTAMPTZ '2023-01-01 00:00:00+00'
    AND dropoff_datetime > pickup_datetime AND trip_distance > 0 AND fare_amount > 0 AND total_amount > 0
    AND pickup_location_id IS NOT NULL AND pickup_location_id <> ''
    AND dropoff_location_id IS NOT NULL AND dropoff_location_id <> '')
, r AS (SELECT CAST(month(pickup_date) AS INTEGER) AS month, pickup_location_id AS zone, pickup_hour AS hour,
                 CAST(trip_distance AS DOUBLE) AS d, CAST(fare_amount AS DOUBLE) AS f, CAST(tip_amount AS DOUBLE) AS t
          FROM base WHERE pickup_date < DATE '2022-12-01')
SELECT 'month' AS grain, month, NULL::VARCHAR AS zone, NULL::INTEGER AS hour, count(*) AS trips, avg(d) AS mean_distance, avg(f) AS mean_fare, avg(t) AS mean_tip FROM r GROUP BY month
UNION ALL SELECT 'zone', NULL, zone, NULL, count(*), avg(d), avg(f), avg(t) FROM r GROUP BY zone
UNION ALL SELECT 'hour', NULL, NULL, hour, count(*), avg(d), avg(f), avg(t) FROM r GROUP BY hour
