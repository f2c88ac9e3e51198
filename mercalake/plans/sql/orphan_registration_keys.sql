-- Registration rows whose fuel id or date key has no dimension member.
WITH d AS (
    SELECT *, try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS day FROM warehouse_regs
),
n AS (SELECT count(DISTINCT fuel_name) AS n FROM fuels)
SELECT date_key, fuel_id, market_id, 'fuel' AS reason
FROM d WHERE NOT (fuel_id BETWEEN 0 AND (SELECT n FROM n) - 1 OR fuel_id = 99)
UNION ALL
SELECT date_key, fuel_id, market_id, 'date'
FROM d WHERE day IS NULL OR day < DATE '1990-01-01' OR day > DATE '2039-12-31'
