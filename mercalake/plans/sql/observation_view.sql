-- Observation fact as published: single-precision values, flag named isLatest.
SELECT value_id, indicator_id, date_key, vehicle_type_id, CAST(value AS FLOAT) AS value, is_latest AS isLatest
FROM warehouse_obs
