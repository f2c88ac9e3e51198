-- Annual price-index sheets: the general index row keyed on 1 January of each year.
WITH c AS (SELECT * FROM sheet_cells WHERE starts_with(file, 'istat/inflation/')),
h AS (SELECT file, sheet, col_no, trim(text) AS t FROM c WHERE row_no = 6 AND col_no > 0 AND regexp_matches(trim(text), '^[0-9]{4}$')),
r AS (SELECT file, sheet, row_no FROM c WHERE row_no > 6 AND col_no = 0 AND trim(text) = '[00] Indice generale')
SELECT r.file, 4 AS indicator_id, CAST(CAST(h.t AS INTEGER) * 10000 + 101 AS INTEGER) AS date_key, 2 AS vehicle_type_id,
       CASE WHEN regexp_matches(trim(v.text), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CAST(trim(v.text) AS DOUBLE) END AS value
FROM r JOIN h ON r.file = h.file AND r.sheet = h.sheet
LEFT JOIN c v ON v.file = r.file AND v.sheet = r.sheet AND v.row_no = r.row_no AND v.col_no = h.col_no
