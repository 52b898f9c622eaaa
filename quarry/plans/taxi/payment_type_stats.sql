SELECT payment_type, count(*) AS trips, avg(CAST(tip_amount AS DOUBLE)) AS mean_tip,
       avg(CAST(total_amount AS DOUBLE)) AS mean_total
FROM taxi_trips
WHERE pickup_datetime >= TIMESTAMPTZ '2022-01-01 00:00:00+00' AND pickup_datetime < TIMESTAMPTZ '2023-01-01 00:00:00+00'
GROUP BY payment_type
