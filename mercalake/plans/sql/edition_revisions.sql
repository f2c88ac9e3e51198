-- Each published value of a national-accounts quarter beside that of the edition before.
WITH rows AS (
    SELECT dataflow, regexp_extract(series_key, '^(.*)\.[^.]*$', 1) AS base_key,
        CASE
            WHEN regexp_matches(time_period, '^[0-9]{4}$') THEN TRY_CAST(time_period AS INT) * 10000 + 101
            WHEN regexp_matches(time_period, '^[0-9]{4}-[Qq][1-4]$')
                THEN TRY_CAST(left(time_period, 4) AS INT) * 10000 + ((TRY_CAST(right(time_period, 1) AS INT) - 1) * 3 + 1) * 100 + 1
            WHEN regexp_matches(time_period, '^[0-9]{4}-M?(0[1-9]|1[0-2])$')
                THEN TRY_CAST(left(time_period, 4) AS INT) * 10000 + TRY_CAST(right(time_period, 2) AS INT) * 100 + 1
        END AS date_key,
        regexp_extract(series_key, '([^.]*)$', 1) AS edition,
        CASE WHEN regexp_matches(regexp_replace(obs_value, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
             THEN CAST(regexp_replace(obs_value, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS value,
        landed_at
    FROM sdmx_obs
    WHERE dataflow IN ('163_156_DF_DCCN_SQCQ_3', '163_156_DF_DCCN_SQCQ_2')
      AND regexp_matches(series_key, '^([^.]*\.){5}[0-9]{4}M[1-9][0-9]?G[1-9][0-9]?$')
),
last AS (
    SELECT * FROM rows WHERE date_key IS NOT NULL AND value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dataflow, base_key, date_key, edition ORDER BY landed_at DESC, value DESC) = 1
)
SELECT dataflow, base_key, date_key, edition, value,
       lag(value) OVER w AS previous_value, value - lag(value) OVER w AS revision
FROM last
WINDOW w AS (PARTITION BY dataflow, base_key, date_key
             ORDER BY CAST(left(edition, 4) AS INT), CAST(regexp_extract(edition, 'M([0-9]+)G', 1) AS INT),
                      CAST(regexp_extract(edition, 'G([0-9]+)', 1) AS INT))
