-- Newest year and month of the registration fact, with its distinct days and rows.
WITH d AS (
    SELECT *, try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS day FROM warehouse_regs
),
m AS (SELECT year(day) * 100 + month(day) AS ym, date_key FROM d WHERE day IS NOT NULL)
SELECT CAST(ym // 100 AS INTEGER) AS year, CAST(ym % 100 AS INTEGER) AS month,
       count(DISTINCT date_key) AS n_days, count(*) AS n_rows
FROM m
WHERE ym = (SELECT max(ym) FROM m)
GROUP BY ym
