-- Per landed series: greatest frequency text, keyed periods, first and last key, last landing.
WITH k AS (
    SELECT *,
        CASE
            WHEN regexp_matches(time_period, '^[0-9]{4}$') THEN TRY_CAST(time_period AS INT) * 10000 + 101
            WHEN regexp_matches(time_period, '^[0-9]{4}-[Qq][1-4]$')
                THEN TRY_CAST(left(time_period, 4) AS INT) * 10000 + ((TRY_CAST(right(time_period, 1) AS INT) - 1) * 3 + 1) * 100 + 1
            WHEN regexp_matches(time_period, '^[0-9]{4}-M?(0[1-9]|1[0-2])$')
                THEN TRY_CAST(left(time_period, 4) AS INT) * 10000 + TRY_CAST(right(time_period, 2) AS INT) * 100 + 1
            WHEN regexp_matches(time_period, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                THEN CAST(strftime(try_strptime(time_period, '%Y-%m-%d'), '%Y%m%d') AS INT)
        END AS pk
    FROM sdmx_obs
)
SELECT dataflow, series_key, max(freq) AS freq, count(DISTINCT pk) AS n_periods,
       min(pk) AS first_date_key, max(pk) AS last_date_key, max(landed_at) AS last_landed_at
FROM k GROUP BY ALL
