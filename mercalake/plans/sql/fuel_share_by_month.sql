-- Fuel mix of passenger cars (market 7): monthly count per fuel and its share of the month.
WITH d AS (
    SELECT *, try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS day
    FROM warehouse_regs WHERE market_id = 7 AND value IS NOT NULL
),
f AS (
    SELECT strftime(day, '%Y-%m') AS year_month, fuel_id, sum(value) AS n
    FROM d WHERE day IS NOT NULL GROUP BY ALL
)
SELECT year_month, fuel_id, n,
       CASE WHEN sum(n) OVER (PARTITION BY year_month) <> 0
            THEN n / sum(n) OVER (PARTITION BY year_month) END AS share
FROM f
