-- Observation flag: true exactly at each (indicator, vehicle type)'s greatest date key.
SELECT value_id, indicator_id, date_key, vehicle_type_id, value,
       date_key = max(date_key) OVER (PARTITION BY indicator_id, vehicle_type_id) AS is_latest
FROM warehouse_obs
