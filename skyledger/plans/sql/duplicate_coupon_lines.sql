-- duplicate_coupon_lines: DuckDB statement over the input tables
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
), occ AS (
  SELECT text, file_name, line_no,
         row_number() OVER (PARTITION BY text ORDER BY landed_at, file_name, line_no) AS rn,
         count(*) OVER (PARTITION BY text) AS copies
  FROM coupons)
SELECT o.file_name AS first_file, o.line_no AS first_line_no, o.copies,
       (SELECT count(DISTINCT file_name) FROM coupons x WHERE x.text = o.text) AS files
FROM occ o WHERE o.rn = 1 AND o.copies >= 2
