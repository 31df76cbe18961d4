-- airport_popularity: DuckDB statement over the input tables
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
), touches AS (SELECT airport, count(*) AS frequency FROM (SELECT origin AS airport FROM coupons UNION ALL SELECT dest FROM coupons) AS e GROUP BY airport)
SELECT * FROM (SELECT row_number() OVER (ORDER BY frequency DESC, airport DESC) AS rank, airport, frequency FROM touches) AS r WHERE rank <= 10000
