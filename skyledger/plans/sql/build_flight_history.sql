-- build_flight_history: DuckDB statement over the input tables
WITH texts AS (
  SELECT *, CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS text
  FROM ontime_lines
), split AS (
  -- commas outside double quotes become line feeds, which no line holds
  SELECT *, string_split(array_to_string(list_transform(string_split(text, '"'),
    lambda p, i: CASE WHEN i % 2 = 1 THEN replace(p, ',', chr(10)) ELSE p END), ''), chr(10)) AS tok
  FROM texts
), fields AS (
  SELECT file_name, line_no, landed_at, text,
    tok[1] AS year,
    tok[6] AS flight_date,
    tok[9] AS carrier,
    tok[12] AS origin,
    tok[18] AS dest,
    tok[24] AS crs_dep_time,
    tok[37] AS arr_delay,
    tok[42] AS cancelled,
    tok[44] AS diverted,
    tok[51] AS carrier_delay,
    tok[52] AS weather_delay,
    tok[53] AS nas_delay,
    tok[54] AS security_delay,
    tok[55] AS late_aircraft_delay
  FROM split WHERE len(tok) >= 55 AND tok[1] <> 'Year'
), typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(flight_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND split_part(flight_date, '-', 1) <> '0000' THEN TRY_CAST(split_part(flight_date, '-', 1) || '-' || lpad(split_part(flight_date, '-', 2), 2, '0') || '-' || lpad(split_part(flight_date, '-', 3), 2, '0') AS DATE) END AS fdate,
    CASE WHEN regexp_full_match(crs_dep_time, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(crs_dep_time, ' ') AS DOUBLE) END AS dep_time,
    CASE WHEN regexp_full_match(trim(arr_delay, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(arr_delay, ' ') AS DOUBLE) END AS arr_delay_n,
    CASE WHEN regexp_full_match(trim(cancelled, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(cancelled, ' ') AS DOUBLE) END AS cancelled_n,
    CASE WHEN regexp_full_match(trim(diverted, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(diverted, ' ') AS DOUBLE) END AS diverted_n,
    CASE WHEN regexp_full_match(trim(carrier_delay, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(carrier_delay, ' ') AS DOUBLE) END AS carrier_delay_n,
    CASE WHEN regexp_full_match(trim(weather_delay, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(weather_delay, ' ') AS DOUBLE) END AS weather_delay_n,
    CASE WHEN regexp_full_match(trim(nas_delay, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(nas_delay, ' ') AS DOUBLE) END AS nas_delay_n,
    CASE WHEN regexp_full_match(trim(security_delay, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(security_delay, ' ') AS DOUBLE) END AS security_delay_n,
    CASE WHEN regexp_full_match(trim(late_aircraft_delay, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(late_aircraft_delay, ' ') AS DOUBLE) END AS late_aircraft_delay_n
  FROM fields
), history AS (
  SELECT file_name, line_no, fdate AS flight_date, carrier, origin, dest, CAST(dep_time AS INTEGER) AS crs_dep_time,
    coalesce(cancelled_n = 1, false) AS cancelled, coalesce(diverted_n = 1, false) AS diverted, arr_delay_n AS arr_delay,
    carrier_delay_n AS carrier_delay, weather_delay_n AS weather_delay, nas_delay_n AS nas_delay, security_delay_n AS security_delay, late_aircraft_delay_n AS late_aircraft_delay
  FROM typed
  WHERE fdate IS NOT NULL AND dep_time BETWEEN 0 AND 2400 AND NOT ((carrier_delay <> '' AND carrier_delay_n IS NULL) OR (weather_delay <> '' AND weather_delay_n IS NULL) OR (nas_delay <> '' AND nas_delay_n IS NULL) OR (security_delay <> '' AND security_delay_n IS NULL) OR (late_aircraft_delay <> '' AND late_aircraft_delay_n IS NULL))
  QUALIFY row_number() OVER (PARTITION BY text ORDER BY landed_at, file_name, line_no) = 1
)
SELECT * FROM history
