-- Distinct landed observations typed and keyed by day; unkeyable periods left out.
WITH d AS (SELECT DISTINCT * FROM sdmx_obs),
k AS (
    SELECT *,
        CASE
            WHEN regexp_matches(time_period, '^[0-9]{4}$') THEN TRY_CAST(time_period AS INT) * 10000 + 101
            WHEN regexp_matches(time_period, '^[0-9]{4}-[Qq][1-4]$')
                THEN TRY_CAST(left(time_period, 4) AS INT) * 10000 + ((TRY_CAST(right(time_period, 1) AS INT) - 1) * 3 + 1) * 100 + 1
            WHEN regexp_matches(time_period, '^[0-9]{4}-M?(0[1-9]|1[0-2])$')
                THEN TRY_CAST(left(time_period, 4) AS INT) * 10000 + TRY_CAST(right(time_period, 2) AS INT) * 100 + 1
            WHEN regexp_matches(time_period, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                THEN CAST(strftime(try_strptime(time_period, '%Y-%m-%d'), '%Y%m%d') AS INT)
        END AS date_key,
        regexp_replace(obs_value, '^\s+|\s+$', '', 'g') AS tv,
        regexp_replace(unit_mult, '^\s+|\s+$', '', 'g') AS tm
    FROM d
)
SELECT dataflow, series_key, freq, time_period, date_key,
       CASE WHEN regexp_matches(tv, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CAST(tv AS DOUBLE) END AS value,
       obs_status,
       CASE WHEN regexp_matches(tm, '^[+-]?[0-9]+$') THEN TRY_CAST(tm AS INTEGER) END AS unit_mult,
       source_file, landed_at
FROM k WHERE date_key IS NOT NULL
