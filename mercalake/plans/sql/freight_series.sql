-- Weekly freight index sheets: five index columns keyed by each row's yyyyMMdd date.
WITH c AS (SELECT * FROM sheet_cells WHERE starts_with(file, 'freight/')),
h AS (SELECT file, sheet, col_no, trim(text) AS header FROM c WHERE row_no = 1),
dc AS (SELECT file, sheet, col_no AS dcol FROM h WHERE header = 'idData'),
m(header, indicator_id) AS (
    VALUES ('TotaleIndiceWCI', 35), ('RotterdamIndiceWCI', 36), ('LosAngelesIndiceWCI', 37),
           ('GenovaIndiceWCI', 38), ('NewYorkIndiceWCI', 39)
),
mc AS (SELECT h.file, h.sheet, h.col_no, m.indicator_id FROM h JOIN m ON h.header = m.header),
d AS (
    SELECT c.file, c.sheet, c.row_no,
           CAST(strftime(try_strptime(trim(c.text), '%Y%m%d'), '%Y%m%d') AS INTEGER) AS date_key
    FROM c JOIN dc ON c.file = dc.file AND c.sheet = dc.sheet AND c.col_no = dc.dcol
    WHERE c.row_no > 1 AND regexp_matches(trim(c.text), '^[0-9]{8}$')
)
SELECT d.file, mc.indicator_id, d.date_key, 2 AS vehicle_type_id,
       CASE WHEN regexp_matches(trim(v.text), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CAST(trim(v.text) AS DOUBLE) END AS value
FROM d JOIN mc ON d.file = mc.file AND d.sheet = mc.sheet
LEFT JOIN c v ON v.file = d.file AND v.sheet = d.sheet AND v.row_no = d.row_no AND v.col_no = mc.col_no
WHERE d.date_key IS NOT NULL
