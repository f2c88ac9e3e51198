-- Single-month and year-to-date sheets: four effects per reported month of the report year.
WITH s AS (
    SELECT *, CASE WHEN starts_with(sheet, 'Auto-') THEN 0 ELSE 1 END AS vt,
           CASE WHEN contains(sheet, 'Puntuale') THEN 34 ELSE 33 END AS hr,
           CASE WHEN contains(sheet, 'Puntuale') THEN 16 ELSE 20 END AS first_id
    FROM sheet_cells
    WHERE sheet IN ('Auto-Puntuale MERCATO', 'Truck-Puntuale MERCATO', 'Auto-Progressivo MERCATO', 'Truck-Progressivo MERCATO')
),
mon(name, m) AS (
    VALUES ('gennaio', 1), ('febbraio', 2), ('marzo', 3), ('aprile', 4), ('maggio', 5), ('giugno', 6),
           ('luglio', 7), ('agosto', 8), ('settembre', 9), ('ottobre', 10), ('novembre', 11), ('dicembre', 12)
),
cols AS (
    SELECT s.file, s.sheet, s.col_no,
           CAST(year(date_trunc('month', CAST(s.modified_at AS DATE)) - INTERVAL 1 MONTH) * 10000 + mon.m * 100 + 1 AS INTEGER) AS date_key
    FROM s JOIN mon ON lower(trim(s.text)) = mon.name
    WHERE s.row_no = s.hr AND s.col_no BETWEEN 3 AND 14
),
lab(label, k) AS (VALUES ('∆ Fatturato', 0), ('Effetto Volumi', 1), ('Effetto Mix CP', 2), ('Effetto Prezzi', 3)),
r AS (SELECT s.file, s.sheet, s.row_no, s.vt, s.first_id + lab.k AS indicator_id FROM s JOIN lab ON s.text = lab.label WHERE s.row_no > s.hr AND s.col_no = 2)
SELECT r.file, r.indicator_id, r.vt AS vehicle_type_id, cols.date_key, CAST(trim(v.text) AS DOUBLE) AS value
FROM r JOIN cols ON r.file = cols.file AND r.sheet = cols.sheet
JOIN s v ON v.file = r.file AND v.sheet = r.sheet AND v.row_no = r.row_no AND v.col_no = cols.col_no
WHERE regexp_matches(trim(v.text), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
