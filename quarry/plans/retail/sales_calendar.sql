WITH d AS (
  SELECT fecha AS d FROM retail_orders
  UNION ALL
  SELECT CAST(trim(periodo) || '-01' AS DATE) FROM sales_targets
  WHERE regexp_full_match(trim(periodo), '[0-9]{4}-(0[1-9]|1[0-2])')),
b AS (SELECT min(d) AS lo, max(d) AS hi FROM d),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM b WHERE lo IS NOT NULL)
SELECT CAST(strftime(date, '%Y%m%d') AS INTEGER) AS date_key, date,
       CAST(year(date) AS INTEGER) AS year, CAST(isoyear(date) AS INTEGER) AS iso_year,
       CAST(quarter(date) AS INTEGER) AS quarter, CAST(month(date) AS INTEGER) AS month,
       CAST(day(date) AS INTEGER) AS day, CAST(isodow(date) AS INTEGER) AS iso_weekday,
       CAST(week(date) AS INTEGER) AS iso_week,
       CAST(date_trunc('month', date) AS DATE) AS month_start, CAST(last_day(date) AS DATE) AS month_end,
       CAST(date_trunc('quarter', date) AS DATE) AS quarter_start, CAST(date_trunc('year', date) AS DATE) AS year_start,
       isodow(date) >= 6 AS is_weekend
FROM days
