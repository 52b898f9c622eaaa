WITH trips AS (
  SELECT * FROM taxi_trips
  WHERE pickup_datetime >= '2022-01-01' AND pickup_datetime < '2023-01-01' AND dropoff_datetime > pickup_datetime AND trip_distance > 0
    AND fare_amount > 0 AND total_amount > 0 AND pickup_location_id <> '' AND dropoff_location_id <> ''),
moves AS (
  SELECT pickup_location_id AS zone, date_trunc('hour', pickup_datetime) AS hour_start, 1 AS departures, 0 AS arrivals FROM trips
  UNION ALL SELECT dropoff_location_id, date_trunc('hour', dropoff_datetime), 0, 1 FROM trips)
SELECT zone, hour_start, sum(departures)::BIGINT AS departures, sum(arrivals)::BIGINT AS arrivals, (sum(arrivals) - sum(departures))::BIGINT AS net
FROM moves GROUP BY 1, 2
