-- Quarterly national-accounts sheets keyed by day 1 of each quarter's last month.
WITH cfg(folder, indicator_id, label) AS (
    VALUES ('istat/gdp/', 1, 'Prodotto interno lordo ai prezzi di mercato'),
           ('istat/gdp_growth/', 2, 'Spesa per consumi finali nazionali')
),
c AS (SELECT s.*, cfg.indicator_id, cfg.label FROM sheet_cells s JOIN cfg ON starts_with(s.file, cfg.folder)),
h AS (SELECT file, sheet, col_no, trim(text) AS t FROM c WHERE row_no = 7 AND col_no > 0 AND regexp_matches(trim(text), '^[0-9]{4}-[Qq][1-4]$')),
r AS (SELECT file, sheet, row_no, indicator_id FROM c WHERE row_no > 7 AND row_no NOT IN (8, 9, 13) AND col_no = 0 AND trim(text) = label)
SELECT r.file, r.indicator_id,
       CAST(CAST(left(h.t, 4) AS INTEGER) * 10000 + CAST(right(h.t, 1) AS INTEGER) * 300 + 1 AS INTEGER) AS date_key,
       2 AS vehicle_type_id, CAST(trim(v.text) AS DOUBLE) AS value
FROM r JOIN h ON r.file = h.file AND r.sheet = h.sheet
JOIN c v ON v.file = r.file AND v.sheet = r.sheet AND v.row_no = r.row_no AND v.col_no = h.col_no
WHERE regexp_matches(trim(v.text), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
