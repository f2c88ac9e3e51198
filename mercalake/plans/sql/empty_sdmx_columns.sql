-- Per dataflow, the attribute columns that are NULL or blank on every row.
WITH u AS (
    SELECT dataflow, 'obs_value' AS column_name, obs_value AS v FROM sdmx_obs
    UNION ALL SELECT dataflow, 'obs_status', obs_status FROM sdmx_obs
    UNION ALL SELECT dataflow, 'unit_meas', unit_meas FROM sdmx_obs
    UNION ALL SELECT dataflow, 'unit_mult', unit_mult FROM sdmx_obs
    UNION ALL SELECT dataflow, 'title', title FROM sdmx_obs
)
SELECT dataflow, column_name FROM u
GROUP BY ALL
HAVING count(*) FILTER (WHERE regexp_replace(v, '^\s+|\s+$', '', 'g') <> '') = 0
