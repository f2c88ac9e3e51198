-- National and policy-rate values reduced to one per key: latest landing, then greatest series key.
WITH macro AS (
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
)
SELECT indicator_id, series_key, date_key, 2 AS vehicle_type_id, value, landed_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY indicator_id, series_key, date_key
                                 ORDER BY landed_at DESC, value DESC NULLS LAST) AS rn
    FROM rows WHERE date_key IS NOT NULL
)
WHERE rn = 1

),
policy AS (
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

),
b AS (
    SELECT indicator_id, date_key, vehicle_type_id, value, series_key, landed_at FROM macro
    UNION ALL
    SELECT indicator_id, date_key, vehicle_type_id, value, series_key, landed_at FROM policy
)
SELECT indicator_id, date_key, vehicle_type_id, value, series_key, landed_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY indicator_id, date_key, vehicle_type_id
                                 ORDER BY landed_at DESC, CAST(series_key AS BLOB) DESC) AS rn
    FROM b
)
WHERE rn = 1
