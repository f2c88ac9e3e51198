-- Per feed the most recently modified workbook (ties: greatest path) and the feed's file count.
WITH f AS (
    SELECT DISTINCT
        CASE WHEN split_part(file, '/', 1) = 'istat' THEN split_part(file, '/', 1) || '/' || split_part(file, '/', 2)
             ELSE split_part(file, '/', 1) END AS feed,
        file, modified_at
    FROM sheet_cells
)
SELECT feed, file, modified_at, n_files FROM (
    SELECT *, row_number() OVER (PARTITION BY feed ORDER BY modified_at DESC, file DESC) AS rn,
           count(DISTINCT file) OVER (PARTITION BY feed) AS n_files
    FROM f
) WHERE rn = 1
