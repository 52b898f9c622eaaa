SELECT count(*) AS total,
       count(*) FILTER (WHERE pickup_datetime IS NULL) AS pickup_null,
       count(*) FILTER (WHERE dropoff_datetime IS NULL) AS dropoff_null,
       count(*) FILTER (WHERE dropoff_datetime <= pickup_datetime) AS bad_duration,
       count(*) FILTER (WHERE pickup_datetime < TIMESTAMPTZ '2022-01-01 00:00:00+00'
                           OR pickup_datetime >= TIMESTAMPTZ '2023-01-01 00:00:00+00') AS outside_2022,
       count(*) FILTER (WHERE trip_distance IS NULL OR trip_distance <= 0) AS distance_non_positive,
       count(*) FILTER (WHERE fare_amount IS NULL OR fare_amount <= 0) AS fare_non_positive,
       count(*) FILTER (WHERE total_amount IS NULL OR total_amount <= 0) AS total_non_positive,
       count(*) FILTER (WHERE pickup_location_id IS NULL OR pickup_location_id = '') AS pickup_zone_missing,
       count(*) FILTER (WHERE dropoff_location_id IS NULL OR dropoff_location_id = '') AS dropoff_zone_missing,
       count(*) FILTER (WHERE passenger_count IS NULL) AS passengers_null,
       min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup
FROM taxi_trips
