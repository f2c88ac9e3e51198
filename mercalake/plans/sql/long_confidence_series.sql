-- Business-confidence sheets: one month per row, the value in column 1.
WITH c AS (SELECT * FROM sheet_cells WHERE starts_with(file, 'istat/confidence/')),
r AS (SELECT file, sheet, row_no, trim(text) AS t FROM c WHERE row_no > 7 AND col_no = 0 AND regexp_matches(trim(text), '^[0-9]{4}-(0[1-9]|1[0-2])$'))
SELECT r.file, 5 AS indicator_id,
       CAST(CAST(left(r.t, 4) AS INTEGER) * 10000 + CAST(right(r.t, 2) AS INTEGER) * 100 + 1 AS INTEGER) AS date_key,
       2 AS vehicle_type_id,
       CASE WHEN regexp_matches(trim(v.text), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CAST(trim(v.text) AS DOUBLE) END AS value
FROM r LEFT JOIN c v ON v.file = r.file AND v.sheet = r.sheet AND v.row_no = r.row_no AND v.col_no = 1
