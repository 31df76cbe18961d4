-- booked_connections: DuckDB statement over the input tables
WITH flight_text AS (
  SELECT file_name, line_no, landed_at, line,
         CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS text
  FROM ontime_lines
), flight_fields AS (
  SELECT file_name, line_no, landed_at, line, text, len(tok) AS positions,
    replace(tok[1], '"', '') AS year,
    replace(tok[6], '"', '') AS flight_date,
    replace(tok[9], '"', '') AS carrier,
    replace(tok[12], '"', '') AS origin,
    replace(tok[19], '"', '') AS dest,
    replace(tok[26], '"', '') AS crs_dep_time,
    replace(tok[53], '"', '') AS carrier_delay,
    replace(tok[54], '"', '') AS weather_delay,
    replace(tok[55], '"', '') AS nas_delay,
    replace(tok[56], '"', '') AS security_delay,
    replace(tok[57], '"', '') AS late_aircraft_delay
  FROM (SELECT *, string_split(text, ',') AS tok FROM flight_text) AS t
), flights AS (
  SELECT * FROM flight_fields WHERE positions >= 57 AND year <> 'Year'
), totals AS (
  SELECT *,
    (CASE WHEN regexp_full_match(trim(carrier_delay, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(carrier_delay, ' ') AS DOUBLE) END) + (CASE WHEN regexp_full_match(trim(weather_delay, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(weather_delay, ' ') AS DOUBLE) END) + (CASE WHEN regexp_full_match(trim(nas_delay, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(nas_delay, ' ') AS DOUBLE) END) + (CASE WHEN regexp_full_match(trim(security_delay, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(security_delay, ' ') AS DOUBLE) END) + (CASE WHEN regexp_full_match(trim(late_aircraft_delay, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(late_aircraft_delay, ' ') AS DOUBLE) END) AS strict_total,
    CASE WHEN carrier_delay = '' AND weather_delay = '' AND nas_delay = '' AND security_delay = '' AND late_aircraft_delay = '' THEN NULL ELSE coalesce((CASE WHEN regexp_full_match(trim(carrier_delay, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(carrier_delay, ' ') AS DOUBLE) END), 0.0) + coalesce((CASE WHEN regexp_full_match(trim(weather_delay, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(weather_delay, ' ') AS DOUBLE) END), 0.0) + coalesce((CASE WHEN regexp_full_match(trim(nas_delay, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(nas_delay, ' ') AS DOUBLE) END), 0.0) + coalesce((CASE WHEN regexp_full_match(trim(security_delay, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(security_delay, ' ') AS DOUBLE) END), 0.0) + coalesce((CASE WHEN regexp_full_match(trim(late_aircraft_delay, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(late_aircraft_delay, ' ') AS DOUBLE) END), 0.0) END AS lenient_total,
    (CASE WHEN carrier_delay = '' THEN 0.0 ELSE (CASE WHEN regexp_full_match(trim(carrier_delay, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(carrier_delay, ' ') AS DOUBLE) END) END) + (CASE WHEN weather_delay = '' THEN 0.0 ELSE (CASE WHEN regexp_full_match(trim(weather_delay, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(weather_delay, ' ') AS DOUBLE) END) END) + (CASE WHEN nas_delay = '' THEN 0.0 ELSE (CASE WHEN regexp_full_match(trim(nas_delay, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(nas_delay, ' ') AS DOUBLE) END) END) + (CASE WHEN security_delay = '' THEN 0.0 ELSE (CASE WHEN regexp_full_match(trim(security_delay, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(security_delay, ' ') AS DOUBLE) END) END) + (CASE WHEN late_aircraft_delay = '' THEN 0.0 ELSE (CASE WHEN regexp_full_match(trim(late_aircraft_delay, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(late_aircraft_delay, ' ') AS DOUBLE) END) END) AS zero_fill_total,
    (CASE WHEN regexp_full_match(flight_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND split_part(flight_date, '-', 1) <> '0000' THEN TRY_CAST(split_part(flight_date, '-', 1) || '-' || lpad(split_part(flight_date, '-', 2), 2, '0') || '-' || lpad(split_part(flight_date, '-', 3), 2, '0') AS DATE) END) AS fdate,
    (CASE WHEN regexp_full_match(crs_dep_time, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(crs_dep_time, ' ') AS DOUBLE) END) AS dep_time
  FROM flights
), legs AS (
  SELECT fdate, origin, dest, carrier, zero_fill_total AS delay,
         CASE WHEN dep_time < 1200 THEN 'first' WHEN dep_time > 1200 THEN 'second' END AS leg
  FROM totals
  WHERE fdate IS NOT NULL AND dep_time IS NOT NULL AND zero_fill_total IS NOT NULL
    AND dep_time <> 1200
), pairs AS (
  SELECT f.fdate AS trip_date, f.origin, f.dest AS via, s.dest AS dest,
         f.carrier AS first_carrier, s.carrier AS second_carrier,
         f.delay AS first_delay, s.delay AS second_delay, f.delay + s.delay AS total_delay
  FROM legs f JOIN legs s
    ON f.leg = 'first' AND s.leg = 'second' AND f.dest = s.origin AND s.fdate = f.fdate + INTERVAL 2 DAY
), best AS (
  SELECT trip_date, origin, via, dest, first_carrier, second_carrier, total_delay,
         origin || ' ' || via || ' ' || dest AS route,
         CAST(strftime(trip_date, '%Y%m%d') AS INTEGER) AS depart_date
  FROM (
    SELECT *, row_number() OVER (PARTITION BY trip_date, origin, via, dest
                                 ORDER BY total_delay, first_carrier, second_carrier) AS rn
    FROM pairs) AS p
  WHERE rn = 1
), coupons AS (
  SELECT DISTINCT replace(tok[1], '"', '') AS itinerary, replace(tok[7], '"', '') AS origin, replace(tok[15], '"', '') AS dest,
    CASE WHEN regexp_full_match(replace(tok[3], '"', ''), ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(replace(tok[3], '"', ''), ' ') AS HUGEINT) END AS n
  FROM (SELECT string_split(CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END, ',') AS tok
        FROM coupon_lines) AS t
  WHERE len(tok) >= 15 AND replace(tok[7], '"', '') <> 'Origin' AND replace(tok[15], '"', '') <> 'Dest'
), booked AS (
  SELECT a.origin, a.dest AS via, b.dest, count(DISTINCT a.itinerary) AS tickets
  FROM coupons AS a JOIN coupons AS b ON a.itinerary = b.itinerary AND a.dest = b.origin AND b.n = a.n + 1
  GROUP BY ALL
), known AS (
  SELECT origin, via, dest, count(*) AS dates, avg(total_delay) AS avg_best_delay FROM best GROUP BY ALL
)
SELECT origin, via, dest, tickets, coalesce(dates, 0) AS dates, avg_best_delay
FROM booked LEFT JOIN known USING (origin, via, dest)
