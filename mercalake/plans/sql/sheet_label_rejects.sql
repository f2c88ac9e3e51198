-- Market-sheet body rows whose column-2 label is not a known effect.
SELECT file, sheet, row_no, text AS label, 'unknown_label' AS reason
FROM (
    SELECT *, CASE WHEN ends_with(sheet, '-Rolling MERCATO') THEN 35
                   WHEN ends_with(sheet, '-Puntuale MERCATO') THEN 34 ELSE 33 END AS hr
    FROM sheet_cells
    WHERE regexp_matches(sheet, '^(Auto|Truck)-(Rolling|Puntuale|Progressivo) MERCATO$')
)
WHERE row_no > hr AND col_no = 2 AND text NOT IN ('∆ Fatturato', 'Effetto Volumi', 'Effetto Mix CP', 'Effetto Prezzi')
