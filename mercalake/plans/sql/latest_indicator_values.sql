-- Newest value of each (indicator, vehicle type) series; on a repeated key the greatest value_id.
SELECT indicator_id, vehicle_type_id, date_key, value_id, value
FROM (
    SELECT *, row_number() OVER (PARTITION BY indicator_id, vehicle_type_id ORDER BY date_key DESC, value_id DESC) AS rn
    FROM warehouse_obs
)
WHERE rn = 1
