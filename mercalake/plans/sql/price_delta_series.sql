-- Average-price sheet: three measures for cars (row 6) and trucks (row 7), dated two months back.
WITH c AS (SELECT * FROM sheet_cells WHERE starts_with(file, 'iam/') AND sheet = 'Prezzi Medi'),
m(header, indicator_id) AS (
    VALUES ('Delta % Prezzo Medio Puntuale', 9), ('Delta % Prezzo Medio YTD', 10), ('Delta % Prezzo Medio Rolling', 11)
),
h AS (SELECT c.file, c.sheet, c.col_no, c.modified_at, m.indicator_id FROM c JOIN m ON trim(c.text) = m.header WHERE c.row_no = 5),
r(row_no, vehicle_type_id) AS (VALUES (6, 0), (7, 1)),
g AS (SELECT h.*, r.row_no, r.vehicle_type_id FROM h CROSS JOIN r)
SELECT g.file, g.indicator_id, g.vehicle_type_id,
       CAST(strftime(date_trunc('month', CAST(g.modified_at AS DATE)) - INTERVAL 2 MONTH, '%Y%m%d') AS INTEGER) AS date_key,
       CASE WHEN regexp_matches(trim(v.text), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CAST(trim(v.text) AS DOUBLE) END AS value
FROM g LEFT JOIN c v ON v.file = g.file AND v.sheet = g.sheet AND v.row_no = g.row_no AND v.col_no = g.col_no
