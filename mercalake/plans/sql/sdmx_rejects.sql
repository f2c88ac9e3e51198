-- Configured-series observations whose period cannot be keyed or whose value is not a number.
WITH cfg(flow, key_re, daily) AS (
    VALUES ('163_156_DF_DCCN_SQCQ_3', '^Q\.IT\.[^.]*\.L_2020\.N\.[^.]*$', false),
           ('163_156_DF_DCCN_SQCQ_2', '^Q\.IT\.B1GQ_B_W2_S1\.GO1\.Y\.[^.]*$', false),
           ('151_874_DF_DCCV_TAXDISOCCUMENS1_1', '^[^.]*\.[^.]*\.[^.]*\.N\.9\.Y15-74\.[^.]*$', false),
           ('167_742', '^A\.IT\.[^.]*\.4\.00$', false),
           ('6_64_DF_DCSC_IESI_2', '^[^.]*\.[^.]*\.[^.]*\.[^.]*\.[^.]*$', false),
           ('168_760_DF_DCSP_IPCA1B2015_2', '^[^.]*\.[^.]*\.[^.]*\.4\.(ENRGY|FUELS)_5DG$', false),
           ('FM', '^B\.U2\.EUR\.4F\.KR\.MRR_FR\.LEV$', true)
),
m AS (
    SELECT o.*, c.daily, regexp_replace(o.obs_value, '^\s+|\s+$', '', 'g') AS tv,
        CASE WHEN c.daily THEN regexp_matches(o.time_period, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                               AND try_strptime(o.time_period, '%Y-%m-%d') IS NOT NULL
             ELSE regexp_matches(o.time_period, '^[0-9]{4}(-[Qq][1-4]|-M?(0[1-9]|1[0-2]))?$') END AS period_ok
    FROM sdmx_obs o JOIN cfg c ON o.dataflow = c.flow AND regexp_matches(o.series_key, c.key_re)
)
SELECT dataflow, series_key, time_period, obs_value, landed_at,
       CASE WHEN NOT period_ok THEN 'bad_period' ELSE 'bad_value' END AS reason
FROM m
WHERE NOT period_ok
   OR NOT (obs_value IS NULL OR tv = '' OR tv = '..' OR regexp_matches(tv, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$'))
