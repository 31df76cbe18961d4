-- airport_departure_arrival_balance: DuckDB statement over the input tables
WITH coupon_text AS (
  SELECT file_name, line_no, landed_at,
         CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS text
  FROM coupon_lines
), coupon_fields AS (
  SELECT file_name, line_no, landed_at, text, len(tok) AS positions,
    replace(tok[7], '"', '') AS origin,
    replace(tok[15], '"', '') AS dest
  FROM (SELECT *, string_split(text, ',') AS tok FROM coupon_text) AS t
), coupons AS (
  SELECT * FROM coupon_fields WHERE positions >= 15 AND origin <> 'Origin' AND dest <> 'Dest'
), e AS (
  SELECT origin AS airport, 1 AS d, 0 AS a FROM coupons UNION ALL SELECT dest, 0, 1 FROM coupons)
SELECT airport, CAST(sum(d) AS BIGINT) AS departures, CAST(sum(a) AS BIGINT) AS arrivals,
       CAST(sum(d) - sum(a) AS BIGINT) AS net
FROM e GROUP BY airport
