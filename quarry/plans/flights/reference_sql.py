"""DuckDB reference SQL for the flight jobs, used by the tests to check the Spark results.

``ACCEPTED_FLIGHTS_SQL`` is a chain of CTEs ending in ``acc``: the typed rows that pass every
row rule. Each report constant appends its final SELECT to that chain.
"""

from quarry.plans.flights.catalog import AIRLINES

_CATALOGUE = ", ".join(f"('{code}', '{name}')" for code, name in AIRLINES.items())
_DEC = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"
_INT = r"'[+-]?[0-9]+'"


def _candidates(col: str, role: str) -> str:
    t = f"trim({col})"
    return f"""
    SELECT rid, '{role}' AS role, try_strptime({t}, '%d/%m/%Y %H:%M') AS v, 0 AS pref FROM raw WHERE contains({t}, '/')
    UNION ALL
    SELECT rid, '{role}', try_strptime({t}, '%m/%d/%Y %H:%M'), 1 FROM raw WHERE contains({t}, '/')
    UNION ALL
    SELECT rid, '{role}', try_strptime({t}, '%m-%d-%Y %I:%M %p'), 0 FROM raw
    WHERE NOT contains({t}, '/') AND contains({t}, '-')"""


TIMELINE_SQL = f"""
WITH raw AS MATERIALIZED (SELECT row_number() OVER () AS rid, * FROM flight_bookings),
cand0 AS ({_candidates('departure_datetime', 'dep')}
    UNION ALL {_candidates('arrival_datetime', 'arr')}
    UNION ALL {_candidates('booking_datetime', 'book')}),
cand AS (SELECT rid, role, v, min(pref) AS pref FROM cand0 WHERE v IS NOT NULL GROUP BY rid, role, v),
base AS (
  SELECT rid, upper(trim(status)) AS st,
         CASE WHEN regexp_full_match(trim(duration_min), {_INT}) THEN TRY_CAST(trim(duration_min) AS INTEGER) END AS dur,
         CASE WHEN regexp_full_match(trim(delay_min), {_INT}) THEN TRY_CAST(trim(delay_min) AS INTEGER) END AS dly
  FROM raw),
combo AS (
  SELECT b.rid, d.v AS dep, a.v AS arr, k.v AS book,
         abs(date_diff('second', d.v, a.v) / 60.0 - (b.dur + b.dly)) AS absres,
         d.pref + a.pref + k.pref AS ps, d.pref AS dp, k.pref AS kp, a.pref AS ap
  FROM base b
  JOIN cand d ON d.rid = b.rid AND d.role = 'dep'
  JOIN cand a ON a.rid = b.rid AND a.role = 'arr'
  JOIN cand k ON k.rid = b.rid AND k.role = 'book'
  WHERE b.st <> 'CANCELLED' AND a.v >= d.v
    AND date_diff('second', d.v, a.v) / 60.0 - (b.dur + b.dly) BETWEEN -10 AND 25
    AND date_diff('second', k.v, d.v) / 86400.0 BETWEEN 1 AND 121
  UNION ALL
  SELECT b.rid, d.v, NULL, k.v, 0.0, d.pref + k.pref, d.pref, k.pref, 0
  FROM base b
  JOIN cand d ON d.rid = b.rid AND d.role = 'dep'
  JOIN cand k ON k.rid = b.rid AND k.role = 'book'
  WHERE b.st = 'CANCELLED' AND date_diff('second', k.v, d.v) / 86400.0 BETWEEN 1 AND 121),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY rid ORDER BY absres, ps, dp, kp, ap, dep, book, arr) AS pos,
         count(*) OVER (PARTITION BY rid) AS n
  FROM combo),
timeline AS (
  SELECT r.rid, c.dep, c.arr, c.book, CAST(coalesce(c.n, 0) AS INTEGER) AS candidate_count
  FROM raw r LEFT JOIN ranked c ON c.rid = r.rid AND c.pos = 1)"""

ACCEPTED_FLIGHTS_SQL = TIMELINE_SQL + f""",
cat AS (SELECT * FROM (VALUES {_CATALOGUE}) AS t(code, name)),
typed AS (
  SELECT r.rid,
         CASE WHEN regexp_full_match(trim(r.record_id), {_INT}) THEN TRY_CAST(trim(r.record_id) AS BIGINT) END AS rec,
         trim(r.record_id) AS rec_text,
         upper(trim(r.airline_code)) AS code, cat.name AS cat_name, lower(trim(r.airline_name)) AS src_name,
         upper(trim(r.flight_number)) AS fnum,
         upper(trim(r.origin_airport)) AS origin, upper(trim(r.destination_airport)) AS destination,
         upper(trim(r.status)) AS status, t.dep, t.arr, t.book, t.candidate_count,
         trim(r.duration_min) AS dur_text, trim(r.delay_min) AS dly_text,
         CASE WHEN regexp_full_match(trim(r.duration_min), {_INT}) THEN TRY_CAST(trim(r.duration_min) AS INTEGER) END AS dur,
         CASE WHEN regexp_full_match(trim(r.delay_min), {_INT}) THEN TRY_CAST(trim(r.delay_min) AS INTEGER) END AS dly,
         trim(r.aircraft_type) AS aircraft_type, upper(trim(r.cabin_class)) AS cabin_class,
         NULLIF(upper(trim(r.seat)), '') AS seat,
         replace(regexp_replace(regexp_replace(lower(trim(r.passenger_id)), 'urn:|uuid:', '', 'g'), '^[{{]+|[}}]+$', '', 'g'),
                 '-', '') AS uuid_hex,
         CASE lower(trim(r.passenger_gender)) WHEN 'm' THEN 'M' WHEN 'masculino' THEN 'M' WHEN 'f' THEN 'F'
              WHEN 'femenino' THEN 'F' WHEN 'x' THEN 'X' WHEN 'nobinario' THEN 'X' END AS gender,
         trim(r.passenger_age) AS age_text,
         CASE WHEN regexp_full_match(trim(r.passenger_age), {_INT}) THEN TRY_CAST(trim(r.passenger_age) AS INTEGER) END AS age,
         NULLIF(upper(trim(r.passenger_nationality)), '') AS nationality,
         coalesce(NULLIF(upper(trim(r.sales_channel)), ''), 'DESCONOCIDO') AS channel,
         upper(trim(r.payment_method)) AS payment,
         CASE WHEN regexp_full_match(replace(trim(r.ticket_price), ',', '.'), {_DEC})
              THEN CAST(round_even(TRY_CAST(replace(trim(r.ticket_price), ',', '.') AS DECIMAL(38,18)), 2) AS DECIMAL(12,2)) END AS price,
         CASE WHEN regexp_full_match(replace(trim(r.ticket_price_usd_est), ',', '.'), {_DEC})
              THEN CAST(round_even(TRY_CAST(replace(trim(r.ticket_price_usd_est), ',', '.') AS DECIMAL(38,18)), 2) AS DECIMAL(12,2)) END AS usd,
         upper(trim(r.currency)) AS currency,
         CASE WHEN regexp_full_match(trim(r.bags_total), {_INT}) THEN TRY_CAST(trim(r.bags_total) AS INTEGER) END AS bags_total,
         CASE WHEN regexp_full_match(trim(r.bags_checked), {_INT}) THEN TRY_CAST(trim(r.bags_checked) AS INTEGER) END AS bags_checked
  FROM raw r JOIN timeline t ON t.rid = r.rid LEFT JOIN cat ON cat.code = upper(trim(r.airline_code))),
keyed AS (SELECT *, count(*) OVER (PARTITION BY coalesce(CAST(rec AS VARCHAR), rec_text)) AS id_rows FROM typed),
checked AS (
  SELECT *,
    coalesce(rec > 0, false) AS ok_record_id,
    coalesce(cat_name IS NOT NULL AND src_name = lower(cat_name) AND starts_with(fnum, code), false) AS ok_airline,
    coalesce(length(origin) = 3 AND length(destination) = 3 AND origin <> destination, false) AS ok_airports,
    coalesce(status IN ('ON_TIME', 'DELAYED', 'CANCELLED', 'DIVERTED') AND candidate_count > 0, false) AS ok_status_timeline,
    coalesce(CASE WHEN status = 'CANCELLED' THEN coalesce(dur_text, '') = '' AND coalesce(dly_text, '') = ''
                  ELSE dur > 0 AND dly >= 0 AND CASE WHEN status = 'DELAYED' THEN dly > 0 ELSE dly = 0 END END,
             false) AS ok_duration_delay,
    coalesce(regexp_full_match(uuid_hex, '[0-9a-f]{{32}}') AND gender IS NOT NULL
             AND (coalesce(age_text, '') = '' OR age BETWEEN 0 AND 120)
             AND (nationality IS NULL OR length(nationality) = 2), false) AS ok_passenger,
    coalesce(payment <> '' AND price >= 0 AND usd >= 0 AND length(currency) = 3, false) AS ok_payment_price,
    coalesce(bags_total >= 0 AND bags_checked >= 0 AND bags_checked <= bags_total, false) AS ok_bags,
    id_rows = 1 AS ok_repeated_id
  FROM keyed),
acc AS (
  SELECT rec AS record_id, code AS airline_code, cat_name AS airline_name, fnum AS flight_number, origin, destination,
         dep AS departure, arr AS arrival, book AS booking, candidate_count, dur AS duration_min, status, dly AS delay_min,
         aircraft_type, cabin_class, seat,
         substr(uuid_hex, 1, 8) || '-' || substr(uuid_hex, 9, 4) || '-' || substr(uuid_hex, 13, 4) || '-'
           || substr(uuid_hex, 17, 4) || '-' || substr(uuid_hex, 21, 12) AS passenger_id,
         gender AS passenger_gender, age AS passenger_age, nationality AS passenger_nationality,
         channel AS sales_channel, payment AS payment_method, price AS ticket_price, currency,
         usd AS ticket_price_usd_est, bags_total, bags_checked
  FROM checked
  WHERE ok_record_id AND ok_airline AND ok_airports AND ok_status_timeline AND ok_duration_delay AND ok_passenger
    AND ok_payment_price AND ok_bags AND ok_repeated_id)"""


def _share(n: str) -> str:
    """Exact half-up 100 * n / all accepted rows as decimal(6,2)."""
    total = "(SELECT count(*) FROM acc)"
    return f"CAST(CAST((20000 * {n} + {total}) // (2 * {total}) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(6,2))"


def _mean(s: str, n: str) -> str:
    """Exact half-up mean of a sum over a count as decimal(12,2)."""
    return (f"CAST(CASE WHEN {n} = 0 THEN NULL ELSE round(CAST({s} AS DECIMAL(28,2)) * 1000000000000 // {n} "
            f"/ 1000000000000.0, 2) END AS DECIMAL(12,2))")


def _usd(name: str = "usd_revenue") -> str:
    return f"CAST(sum(ticket_price_usd_est) AS DECIMAL(18,2)) AS {name}"


AIRLINE_PUNCTUALITY_SQL = ACCEPTED_FLIGHTS_SQL + f""",
g AS (SELECT airline_code, count(*) AS total, count(*) FILTER (WHERE status = 'ON_TIME') AS on_time,
             count(*) FILTER (WHERE status = 'DELAYED') AS delayed, count(*) FILTER (WHERE status = 'CANCELLED') AS cancelled,
             count(*) FILTER (WHERE status = 'DIVERTED') AS diverted FROM acc GROUP BY airline_code)
SELECT airline_code, total, on_time, delayed, cancelled, diverted,
       CAST(CAST((20000 * on_time + total) // (2 * total) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(6,2)) AS on_time_pct
FROM g"""

FLIGHT_STATUS_SHARE_SQL = ACCEPTED_FLIGHTS_SQL + f"""
SELECT status, count(*) AS records, {_share('count(*)')} AS share FROM acc GROUP BY status"""

TOP_DESTINATIONS_SQL = ACCEPTED_FLIGHTS_SQL + f"""
SELECT destination, count(*) AS records, {_share('count(*)')} AS share, {_usd()}
FROM acc GROUP BY destination ORDER BY records DESC, destination LIMIT 5"""

TOP_ORIGINS_SQL = ACCEPTED_FLIGHTS_SQL + f"""
SELECT origin, count(*) AS records, {_usd()} FROM acc GROUP BY origin ORDER BY records DESC, origin LIMIT 5"""

TOP_ROUTES_SQL = ACCEPTED_FLIGHTS_SQL + f"""
SELECT origin || ' -> ' || destination AS route, origin, destination, count(*) AS records, {_usd()},
       {_mean('sum(duration_min)', 'count(duration_min)')} AS mean_duration
FROM acc GROUP BY origin, destination ORDER BY records DESC, origin, destination LIMIT 5"""

AIRLINE_SHARE_SQL = ACCEPTED_FLIGHTS_SQL + f"""
SELECT airline_code, min(airline_name) AS airline_name, count(*) AS records, {_share('count(*)')} AS share
FROM acc GROUP BY airline_code"""

AIRLINE_DELAYS_SQL = ACCEPTED_FLIGHTS_SQL + f"""
SELECT airline_code, count(*) AS delayed, {_mean('sum(delay_min)', 'count(delay_min)')} AS mean_delay,
       min(delay_min) AS min_delay, max(delay_min) AS max_delay
FROM acc WHERE status = 'DELAYED' GROUP BY airline_code"""

AIRLINE_CANCELLATIONS_SQL = ACCEPTED_FLIGHTS_SQL + """,
g AS (SELECT airline_code, count(*) AS total, count(*) FILTER (WHERE status = 'CANCELLED') AS cancelled
      FROM acc GROUP BY airline_code)
SELECT airline_code, total, cancelled,
       CAST(CAST((20000 * cancelled + total) // (2 * total) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(6,2)) AS cancel_pct
FROM g"""

AIRLINE_REVENUE_SQL = ACCEPTED_FLIGHTS_SQL + f"""
SELECT airline_code, count(*) AS records, {_usd()},
       {_mean('sum(ticket_price_usd_est)', 'count(ticket_price_usd_est)')} AS usd_mean
FROM acc GROUP BY airline_code"""

CURRENCY_AMOUNTS_SQL = ACCEPTED_FLIGHTS_SQL + f"""
SELECT currency, count(*) AS records, CAST(sum(ticket_price) AS DECIMAL(18,2)) AS local_sum,
       {_mean('sum(ticket_price)', 'count(ticket_price)')} AS local_mean, {_usd('usd_sum')}
FROM acc GROUP BY currency"""

CABIN_SUMMARY_SQL = ACCEPTED_FLIGHTS_SQL + f"""
SELECT cabin_class, count(*) AS records,
       {_mean('sum(ticket_price_usd_est)', 'count(ticket_price_usd_est)')} AS usd_mean, {_usd()},
       count(*) FILTER (WHERE status = 'CANCELLED') AS cancelled
FROM acc GROUP BY cabin_class"""

CHANNEL_SHARE_SQL = ACCEPTED_FLIGHTS_SQL + f"""
SELECT sales_channel, count(*) AS records, {_share('count(*)')} AS share, {_usd()} FROM acc GROUP BY sales_channel"""

PAYMENT_SHARE_SQL = ACCEPTED_FLIGHTS_SQL + f"""
SELECT payment_method, count(*) AS records, {_share('count(*)')} AS share, {_usd()} FROM acc GROUP BY payment_method"""

MONTHLY_STATUS_TREND_SQL = ACCEPTED_FLIGHTS_SQL + f"""
SELECT CAST(year(departure) AS INTEGER) AS year, CAST(month(departure) AS INTEGER) AS month,
       ['enero','febrero','marzo','abril','mayo','junio','julio','agosto','septiembre','octubre','noviembre',
        'diciembre'][month(departure)] AS month_name,
       count(*) AS records, count(*) FILTER (WHERE status = 'ON_TIME') AS on_time,
       count(*) FILTER (WHERE status = 'DELAYED') AS delayed, count(*) FILTER (WHERE status = 'CANCELLED') AS cancelled,
       count(*) FILTER (WHERE status = 'DIVERTED') AS diverted, {_usd()}
FROM acc GROUP BY 1, 2, 3"""

LEAD_TIME_BANDS_SQL = ACCEPTED_FLIGHTS_SQL + """,
b AS (SELECT CASE WHEN d BETWEEN 0 AND 7 THEN '0-7' WHEN d BETWEEN 8 AND 30 THEN '8-30'
                  WHEN d BETWEEN 31 AND 60 THEN '31-60' WHEN d BETWEEN 61 AND 90 THEN '61-90' ELSE '90+' END AS band, m
      FROM (SELECT date_diff('day', CAST(booking AS DATE), CAST(departure AS DATE)) AS d,
                   date_diff('minute', booking, departure) AS m FROM acc))
SELECT band, count(*) AS records,
       CAST(round(CAST(sum(m) AS DECIMAL(28,2)) * 1000000000000 // (count(m) * 1440) / 1000000000000.0, 2)
            AS DECIMAL(12,2)) AS mean_lead_days
FROM b GROUP BY band"""

BAGGAGE_SUMMARY_SQL = ACCEPTED_FLIGHTS_SQL + f"""
SELECT bags_total, count(*) AS records, {_mean('sum(bags_checked)', 'count(bags_checked)')} AS mean_checked
FROM acc GROUP BY bags_total"""

GENDER_SHARE_SQL = ACCEPTED_FLIGHTS_SQL + f"""
SELECT passenger_gender AS gender, count(*) AS records, {_share('count(*)')} AS share FROM acc GROUP BY 1"""

NATIONALITY_SHARE_SQL = ACCEPTED_FLIGHTS_SQL + f"""
SELECT coalesce(passenger_nationality, 'DESCONOCIDA') AS nationality, count(*) AS records,
       {_share('count(*)')} AS share FROM acc GROUP BY 1"""

AGE_BANDS_SQL = ACCEPTED_FLIGHTS_SQL + f"""
SELECT CASE WHEN passenger_age IS NULL THEN 'Desconocido' WHEN passenger_age < 18 THEN '<18'
            WHEN passenger_age <= 25 THEN '18-25' WHEN passenger_age <= 35 THEN '26-35'
            WHEN passenger_age <= 45 THEN '36-45' WHEN passenger_age <= 60 THEN '46-60' ELSE '60+' END AS age_band,
       count(*) AS records, {_share('count(*)')} AS share
FROM acc GROUP BY 1"""

AIRCRAFT_SUMMARY_SQL = ACCEPTED_FLIGHTS_SQL + f"""
SELECT aircraft_type, count(*) AS records, {_mean('sum(duration_min)', 'count(duration_min)')} AS mean_duration,
       {_mean('sum(ticket_price_usd_est)', 'count(ticket_price_usd_est)')} AS usd_mean
FROM acc GROUP BY aircraft_type"""

TOP_DESTINATIONS_BY_REVENUE_SQL = ACCEPTED_FLIGHTS_SQL + f"""
SELECT destination, count(*) AS records, {_usd()},
       {_mean('sum(ticket_price_usd_est)', 'count(ticket_price_usd_est)')} AS usd_mean
FROM acc GROUP BY destination ORDER BY usd_revenue DESC, destination LIMIT 5"""

LOAD_QUALITY_SUMMARY_SQL = ACCEPTED_FLIGHTS_SQL + """
SELECT count(*) AS records, count(DISTINCT record_id) AS distinct_ids,
       count(*) FILTER (WHERE arrival < departure) AS arrival_before_departure,
       count(*) FILTER (WHERE booking > departure) AS booking_after_departure,
       count(*) FILTER (WHERE origin = destination) AS same_airport,
       count(*) FILTER (WHERE bags_checked > bags_total) AS checked_above_total,
       count(*) FILTER (WHERE ticket_price < 0 OR ticket_price_usd_est < 0) AS negative_price
FROM acc"""

FACT_SUMMARY_SQL = ACCEPTED_FLIGHTS_SQL + f"""
SELECT count(*) AS records, count(DISTINCT record_id) AS distinct_ids, count(DISTINCT passenger_id) AS passengers,
       {_usd()}, {_mean('sum(ticket_price_usd_est)', 'count(ticket_price_usd_est)')} AS usd_mean,
       {_mean('sum(duration_min)', 'count(duration_min)')} AS mean_duration,
       {_mean('sum(delay_min)', 'count(delay_min)')} AS mean_delay
FROM acc"""

DISTINCT_FLIGHTS_SQL = ACCEPTED_FLIGHTS_SQL + """
SELECT count(*) AS flights FROM (SELECT DISTINCT airline_code, flight_number, origin, destination, departure FROM acc)"""

FLIGHT_TIMELINE_REPAIR_SQL = TIMELINE_SQL + """
SELECT r.record_id, t.dep AS departure, t.arr AS arrival, t.book AS booking, t.candidate_count
FROM raw r JOIN timeline t ON t.rid = r.rid"""

FLIGHT_CONSTRAINT_CHECKS_SQL = ACCEPTED_FLIGHTS_SQL + """
SELECT record_id, rule FROM (
  SELECT record_id, 'price_non_negative' AS rule FROM acc WHERE NOT coalesce(ticket_price >= 0 AND ticket_price_usd_est >= 0, true)
  UNION ALL SELECT record_id, 'bags_checked_le_total' FROM acc WHERE NOT coalesce(bags_checked <= bags_total, true)
  UNION ALL SELECT record_id, 'airports_differ' FROM acc WHERE NOT coalesce(origin <> destination, true)
  UNION ALL SELECT record_id, 'arrival_after_departure' FROM acc WHERE NOT coalesce(arrival >= departure, true)
  UNION ALL SELECT record_id, 'booking_before_departure' FROM acc WHERE NOT coalesce(booking <= departure, true))"""

REFERENCE_SQL = {
    "airline_punctuality": AIRLINE_PUNCTUALITY_SQL,
    "flight_status_share": FLIGHT_STATUS_SHARE_SQL,
    "top_destinations": TOP_DESTINATIONS_SQL,
    "top_origins": TOP_ORIGINS_SQL,
    "top_routes": TOP_ROUTES_SQL,
    "airline_share": AIRLINE_SHARE_SQL,
    "airline_delays": AIRLINE_DELAYS_SQL,
    "airline_cancellations": AIRLINE_CANCELLATIONS_SQL,
    "airline_revenue": AIRLINE_REVENUE_SQL,
    "currency_amounts": CURRENCY_AMOUNTS_SQL,
    "cabin_summary": CABIN_SUMMARY_SQL,
    "channel_share": CHANNEL_SHARE_SQL,
    "payment_share": PAYMENT_SHARE_SQL,
    "monthly_status_trend": MONTHLY_STATUS_TREND_SQL,
    "lead_time_bands": LEAD_TIME_BANDS_SQL,
    "baggage_summary": BAGGAGE_SUMMARY_SQL,
    "gender_share": GENDER_SHARE_SQL,
    "nationality_share": NATIONALITY_SHARE_SQL,
    "age_bands": AGE_BANDS_SQL,
    "aircraft_summary": AIRCRAFT_SUMMARY_SQL,
    "top_destinations_by_revenue": TOP_DESTINATIONS_BY_REVENUE_SQL,
    "load_quality_summary": LOAD_QUALITY_SUMMARY_SQL,
    "fact_summary": FACT_SUMMARY_SQL,
    "distinct_flights": DISTINCT_FLIGHTS_SQL,
    "flight_timeline_repair": FLIGHT_TIMELINE_REPAIR_SQL,
    "flight_constraint_checks": FLIGHT_CONSTRAINT_CHECKS_SQL,
}
