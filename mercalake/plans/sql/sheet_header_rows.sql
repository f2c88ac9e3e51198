-- Every column of each known sheet's header row; absent cells named 'Unnamed: <col>'.
WITH h AS (
    SELECT *, CASE
        WHEN sheet = 'Prezzi Medi' THEN 5
        WHEN ends_with(sheet, 'Rolling MERCATO') THEN 35
        WHEN ends_with(sheet, 'Puntuale MERCATO') THEN 34
        WHEN ends_with(sheet, 'Progressivo MERCATO') THEN 33
        WHEN starts_with(file, 'freight/') THEN 1
        WHEN starts_with(file, 'istat/gdp/') OR starts_with(file, 'istat/gdp_growth/')
          OR starts_with(file, 'istat/unemployment/') OR starts_with(file, 'istat/confidence/') THEN 7
        WHEN starts_with(file, 'istat/energy/') OR starts_with(file, 'istat/inflation/') THEN 6
    END AS header_row
    FROM sheet_cells
),
hc AS (SELECT file, sheet, header_row, col_no, text FROM h WHERE row_no = header_row),
w AS (SELECT file, sheet, header_row, max(col_no) AS last FROM hc GROUP BY ALL),
g AS (SELECT file, sheet, header_row, unnest(generate_series(0, last)) AS col_no FROM w)
SELECT g.file, g.sheet, g.header_row, CAST(g.col_no AS INTEGER) AS col_no,
       coalesce(hc.text, 'Unnamed: ' || g.col_no) AS header
FROM g LEFT JOIN hc ON hc.file = g.file AND hc.sheet = g.sheet AND hc.col_no = g.col_no
