-- Consumer-price sheets: energy goods (7) and transport fuel (8) rows; the last header column is ignored.
WITH c AS (SELECT * FROM sheet_cells WHERE starts_with(file, 'istat/energy/')),
last AS (SELECT file, sheet, max(col_no) AS lc FROM c WHERE row_no = 6 GROUP BY ALL),
h AS (
    SELECT c.file, c.sheet, c.col_no, trim(c.text) AS t FROM c JOIN last ON c.file = last.file AND c.sheet = last.sheet
    WHERE c.row_no = 6 AND c.col_no > 0 AND c.col_no < last.lc AND regexp_matches(trim(c.text), '^[0-9]{4}-(0[1-9]|1[0-2])$')
),
r AS (
    SELECT file, sheet, row_no,
           CASE WHEN starts_with(trim(text), '[FUELS_5DG]') THEN 8 WHEN starts_with(trim(text), '[ENRGY_5DG]') THEN 7 END AS indicator_id
    FROM c WHERE row_no > 6 AND col_no = 0
)
SELECT r.file, r.indicator_id,
       CAST(CAST(left(h.t, 4) AS INTEGER) * 10000 + CAST(right(h.t, 2) AS INTEGER) * 100 + 1 AS INTEGER) AS date_key,
       2 AS vehicle_type_id,
       CASE WHEN regexp_matches(trim(v.text), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CAST(trim(v.text) AS DOUBLE) END AS value
FROM r JOIN h ON r.file = h.file AND r.sheet = h.sheet
LEFT JOIN c v ON v.file = r.file AND v.sheet = r.sheet AND v.row_no = r.row_no AND v.col_no = h.col_no
WHERE r.indicator_id IS NOT NULL
