-- Every value a key has had: of each landing the greatest series key, equal values in a row merged.
WITH cfg(indicator_id, flow, key_re) AS (
    VALUES (1, '163_156_DF_DCCN_SQCQ_3', '^Q\.IT\.[^.]*\.L_2020\.N\.[^.]*$'),
           (2, '163_156_DF_DCCN_SQCQ_2', '^Q\.IT\.B1GQ_B_W2_S1\.GO1\.Y\.[^.]*$'),
           (3, '151_874_DF_DCCV_TAXDISOCCUMENS1_1', '^[^.]*\.[^.]*\.[^.]*\.N\.9\.Y15-74\.[^.]*$'),
           (4, '167_742', '^A\.IT\.[^.]*\.4\.00$'),
           (5, '6_64_DF_DCSC_IESI_2', '^[^.]*\.[^.]*\.[^.]*\.[^.]*\.[^.]*$'),
           (7, '168_760_DF_DCSP_IPCA1B2015_2', '^[^.]*\.[^.]*\.[^.]*\.4\.ENRGY_5DG$'),
           (8, '168_760_DF_DCSP_IPCA1B2015_2', '^[^.]*\.[^.]*\.[^.]*\.4\.FUELS_5DG$')
),
rows AS (
    SELECT c.indicator_id, o.series_key, o.landed_at,
        CASE
            WHEN regexp_matches(time_period, '^[0-9]{4}$') THEN TRY_CAST(time_period AS INT) * 10000 + 101
            WHEN regexp_matches(time_period, '^[0-9]{4}-[Qq][1-4]$')
                THEN TRY_CAST(left(time_period, 4) AS INT) * 10000 + ((TRY_CAST(right(time_period, 1) AS INT) - 1) * 3 + 1) * 100 + 1
            WHEN regexp_matches(time_period, '^[0-9]{4}-M?(0[1-9]|1[0-2])$')
                THEN TRY_CAST(left(time_period, 4) AS INT) * 10000 + TRY_CAST(right(time_period, 2) AS INT) * 100 + 1
        END AS date_key,
        CASE WHEN regexp_matches(regexp_replace(obs_value, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
             THEN CAST(regexp_replace(obs_value, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS value
    FROM sdmx_obs o JOIN cfg c ON o.dataflow = c.flow AND regexp_matches(o.series_key, c.key_re)
),
policy AS (
    SELECT series_key, landed_at,
        CASE WHEN regexp_matches(time_period, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_strptime(time_period, '%Y-%m-%d') END AS day,
        CASE WHEN regexp_matches(regexp_replace(obs_value, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
             THEN CAST(regexp_replace(obs_value, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS value
    FROM sdmx_obs
    WHERE dataflow = 'FM' AND series_key = 'B.U2.EUR.4F.KR.MRR_FR.LEV'
),
landed AS (
    SELECT indicator_id, date_key, series_key, landed_at, value FROM rows WHERE date_key IS NOT NULL
    UNION ALL
    SELECT 6, CAST(strftime(day, '%Y%m%d') AS INT), series_key, landed_at, value FROM policy WHERE day IS NOT NULL
),
one_each AS (
    SELECT * FROM landed
    QUALIFY row_number() OVER (PARTITION BY indicator_id, date_key, landed_at ORDER BY CAST(series_key AS BLOB) DESC, value DESC NULLS LAST) = 1
),
changes AS (
    SELECT * FROM one_each
    WINDOW w AS (PARTITION BY indicator_id, date_key ORDER BY landed_at)
    QUALIFY row_number() OVER w = 1 OR value IS DISTINCT FROM lag(value) OVER w
)
SELECT indicator_id, date_key, 2 AS vehicle_type_id, landed_at AS valid_from,
       lead(landed_at) OVER (PARTITION BY indicator_id, date_key ORDER BY landed_at) AS valid_to, value
FROM changes
