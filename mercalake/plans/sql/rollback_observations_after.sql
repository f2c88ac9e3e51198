-- Observations up to 20260331, reflagged at each series' newest remaining date.
SELECT value_id, indicator_id, date_key, vehicle_type_id, value,
       date_key = max(date_key) OVER (PARTITION BY indicator_id, vehicle_type_id) AS is_latest
FROM warehouse_obs
WHERE date_key <= 20260331
