-- Monthly unemployment sheets: the 'Totale' / '15-74 anni' row across the month columns.
WITH c AS (SELECT * FROM sheet_cells WHERE starts_with(file, 'istat/unemployment/')),
h AS (SELECT file, sheet, col_no, trim(text) AS t FROM c WHERE row_no = 7 AND col_no > 1 AND regexp_matches(trim(text), '^[0-9]{4}-(0[1-9]|1[0-2])$')),
r AS (
    SELECT a.file, a.sheet, a.row_no FROM c a JOIN c b ON a.file = b.file AND a.sheet = b.sheet AND a.row_no = b.row_no
    WHERE a.row_no > 7 AND a.col_no = 0 AND trim(a.text) = 'Totale' AND b.col_no = 1 AND trim(b.text) = '15-74 anni'
)
SELECT r.file, 3 AS indicator_id,
       CAST(CAST(left(h.t, 4) AS INTEGER) * 10000 + CAST(right(h.t, 2) AS INTEGER) * 100 + 1 AS INTEGER) AS date_key,
       2 AS vehicle_type_id,
       CASE WHEN regexp_matches(trim(v.text), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CAST(trim(v.text) AS DOUBLE) END AS value
FROM r JOIN h ON r.file = h.file AND r.sheet = h.sheet
LEFT JOIN c v ON v.file = r.file AND v.sheet = r.sheet AND v.row_no = r.row_no AND v.col_no = h.col_no
