-- Main refinancing rate on each landed day of change, latest landing per day.
WITH rows AS (
    SELECT series_key, landed_at,
        CASE WHEN regexp_matches(time_period, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_strptime(time_period, '%Y-%m-%d') END AS day,
        CASE WHEN regexp_matches(regexp_replace(obs_value, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
             THEN CAST(regexp_replace(obs_value, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS value
    FROM sdmx_obs
    WHERE dataflow = 'FM' AND series_key = 'B.U2.EUR.4F.KR.MRR_FR.LEV'
)
SELECT 6 AS indicator_id, series_key, CAST(strftime(day, '%Y%m%d') AS INT) AS date_key, 2 AS vehicle_type_id,
       'Q' || quarter(day) AS quarter, value, landed_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY day ORDER BY landed_at DESC, value DESC NULLS LAST) AS rn
    FROM rows WHERE day IS NOT NULL
)
WHERE rn = 1
