-- Rolling twelve-month sheets: months left of January belong to the year before the report year.
WITH s AS (
    SELECT *, CASE WHEN starts_with(sheet, 'Auto-') THEN 0 ELSE 1 END AS vt
    FROM sheet_cells WHERE sheet IN ('Auto-Rolling MERCATO', 'Truck-Rolling MERCATO')
),
mon(name, m) AS (
    VALUES ('gennaio', 1), ('febbraio', 2), ('marzo', 3), ('aprile', 4), ('maggio', 5), ('giugno', 6),
           ('luglio', 7), ('agosto', 8), ('settembre', 9), ('ottobre', 10), ('novembre', 11), ('dicembre', 12)
),
hm AS (
    SELECT s.file, s.sheet, s.col_no, mon.m,
           year(date_trunc('month', CAST(s.modified_at AS DATE)) - INTERVAL 1 MONTH) AS ry
    FROM s JOIN mon ON lower(trim(s.text)) = mon.name
    WHERE s.row_no = 35 AND s.col_no BETWEEN 3 AND 14
),
jan AS (SELECT file, sheet, min(col_no) AS jc FROM hm WHERE m = 1 GROUP BY ALL),
cols AS (
    SELECT hm.file, hm.sheet, hm.col_no,
           CAST((CASE WHEN hm.col_no < jan.jc THEN hm.ry - 1 ELSE hm.ry END) * 10000 + hm.m * 100 + 1 AS INTEGER) AS date_key
    FROM hm JOIN jan ON hm.file = jan.file AND hm.sheet = jan.sheet
),
lab(label, k) AS (VALUES ('∆ Fatturato', 0), ('Effetto Volumi', 1), ('Effetto Mix CP', 2), ('Effetto Prezzi', 3)),
r AS (SELECT s.file, s.sheet, s.row_no, s.vt, 12 + lab.k AS indicator_id FROM s JOIN lab ON s.text = lab.label WHERE s.row_no > 35 AND s.col_no = 2)
SELECT r.file, r.indicator_id, r.vt AS vehicle_type_id, cols.date_key,
       CASE WHEN regexp_matches(trim(v.text), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CAST(trim(v.text) AS DOUBLE) END AS value
FROM r JOIN cols ON r.file = cols.file AND r.sheet = cols.sheet
LEFT JOIN s v ON v.file = r.file AND v.sheet = r.sheet AND v.row_no = r.row_no AND v.col_no = cols.col_no
