-- Older registration flag: true on the newest day of each (fuel, market).
SELECT date_key, fuel_id, market_id, value,
       date_key = max(date_key) OVER (PARTITION BY fuel_id, market_id) AS is_latest
FROM warehouse_regs
