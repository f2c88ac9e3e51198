-- Observation rows whose indicator, vehicle type or date key has no dimension member.
WITH d AS (
    SELECT *, try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS day FROM warehouse_obs
)
SELECT value_id, indicator_id, date_key, vehicle_type_id, 'indicator' AS reason
FROM d WHERE indicator_id NOT BETWEEN 1 AND 39
UNION ALL
SELECT value_id, indicator_id, date_key, vehicle_type_id, 'vehicle_type'
FROM d WHERE vehicle_type_id NOT IN (0, 1, 2)
UNION ALL
SELECT value_id, indicator_id, date_key, vehicle_type_id, 'date'
FROM d WHERE day IS NULL OR day < DATE '1990-01-01' OR day > DATE '2039-12-31'
