-- Landings, distinct values and last value of every landed observation.
WITH v AS (SELECT *, regexp_replace(obs_value, '^\s+|\s+$', '', 'g') AS tv FROM sdmx_obs)
SELECT dataflow, series_key, time_period,
       count(DISTINCT landed_at) AS n_landings, count(DISTINCT tv) AS n_values,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
       (array_agg(tv ORDER BY landed_at DESC, tv DESC NULLS LAST))[1] AS last_value,
       count(DISTINCT tv) > 1 AS revised
FROM v GROUP BY ALL
