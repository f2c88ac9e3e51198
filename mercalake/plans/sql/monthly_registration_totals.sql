-- Monthly registration totals per market over real-day keys.
WITH d AS (
    SELECT *, try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS day FROM warehouse_regs
)
SELECT market_id, strftime(day, '%Y-%m') AS year_month, sum(value) AS total, count(DISTINCT date_key) AS n_days
FROM d WHERE day IS NOT NULL
GROUP BY ALL
