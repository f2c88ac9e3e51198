-- Monthly registrations beside unemployment (3), confidence (5) and fuel prices (8).
WITH d AS (
    SELECT *, try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS day FROM warehouse_regs
),
m AS (
    SELECT strftime(day, '%Y-%m') AS year_month, sum(value) AS registrations
    FROM d WHERE day IS NOT NULL GROUP BY ALL
),
o AS (
    SELECT indicator_id, date_key, arg_max(value, value_id) AS value
    FROM warehouse_obs
    WHERE vehicle_type_id = 2 AND indicator_id IN (3, 5, 8)
    GROUP BY ALL
)
SELECT m.year_month, m.registrations,
       (SELECT value FROM o WHERE o.indicator_id = 3 AND o.date_key = CAST(replace(m.year_month, '-', '') || '01' AS INTEGER)) AS unemployment,
       (SELECT value FROM o WHERE o.indicator_id = 5 AND o.date_key = CAST(replace(m.year_month, '-', '') || '01' AS INTEGER)) AS confidence,
       (SELECT value FROM o WHERE o.indicator_id = 8 AND o.date_key = CAST(replace(m.year_month, '-', '') || '01' AS INTEGER)) AS fuel_price
FROM m
