-- Registration flag: every day of the newest year and month among real-day keys.
WITH d AS (
    SELECT *, try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS day
    FROM warehouse_regs
),
newest AS (SELECT max(year(day) * 100 + month(day)) AS ym FROM d WHERE day IS NOT NULL)
SELECT date_key, fuel_id, market_id, value,
       coalesce(year(day) * 100 + month(day) = (SELECT ym FROM newest), false) AS is_latest
FROM d
