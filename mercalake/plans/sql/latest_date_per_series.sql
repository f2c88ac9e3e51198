-- Per indicator series: first and last date key, rows and NULL values.
SELECT indicator_id, vehicle_type_id, min(date_key) AS first_date_key, max(date_key) AS last_date_key,
       count(*) AS n_rows, count(*) FILTER (WHERE value IS NULL) AS n_null_values
FROM warehouse_obs
GROUP BY ALL
