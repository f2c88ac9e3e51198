-- Observation keys held by several rows, and value ids used more than once.
SELECT 'key' AS kind, indicator_id, date_key, vehicle_type_id, count(*) AS n,
       min(value_id) AS min_value_id, max(value_id) AS max_value_id
FROM warehouse_obs
GROUP BY indicator_id, date_key, vehicle_type_id
HAVING count(*) > 1
UNION ALL
SELECT 'value_id',
       CASE WHEN count(DISTINCT indicator_id) = 1 THEN min(indicator_id) END,
       CASE WHEN count(DISTINCT date_key) = 1 THEN min(date_key) END,
       CASE WHEN count(DISTINCT vehicle_type_id) = 1 THEN min(vehicle_type_id) END,
       count(*), value_id, value_id
FROM warehouse_obs
GROUP BY value_id
HAVING count(*) > 1
