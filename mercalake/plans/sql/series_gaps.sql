-- Stretches of periods without a value between two periods that have one, per landed series.
WITH forms(freq, form, per_year) AS (
    VALUES ('A', '^([0-9]{4})()$', 1), ('Q', '^([0-9]{4})-[Qq]([1-4])$', 4), ('M', '^([0-9]{4})-M?(0[1-9]|1[0-2])$', 12)
),
rows AS (
    SELECT o.dataflow, o.series_key, o.freq, f.per_year, o.landed_at,
           CAST(left(time_period, 4) AS INT) * f.per_year
             + CASE o.freq WHEN 'A' THEN 0 WHEN 'Q' THEN CAST(right(time_period, 1) AS INT) - 1 ELSE CAST(right(time_period, 2) AS INT) - 1 END AS period,
           coalesce(regexp_matches(regexp_replace(obs_value, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$'), false) AS filled
    FROM sdmx_obs o JOIN forms f ON o.freq = f.freq AND regexp_matches(o.time_period, f.form)
),
periods AS (
    SELECT dataflow, series_key, freq, per_year, period, bool_or(filled) AS filled
    FROM (SELECT *, max(landed_at) OVER (PARTITION BY dataflow, series_key, freq, period) AS newest FROM rows)
    WHERE landed_at = newest GROUP BY ALL
),
spans AS (
    SELECT *, lead(period) OVER (PARTITION BY dataflow, series_key, freq ORDER BY period) AS following FROM periods WHERE filled
),
holes AS (
    SELECT s.*, (SELECT count(*) FROM periods p WHERE p.dataflow = s.dataflow AND p.series_key = s.series_key
                 AND p.freq = s.freq AND p.period > s.period AND p.period < s.following) AS delivered
    FROM spans s WHERE following > period + 1
)
SELECT dataflow, series_key, freq,
       CAST((period + 1) // per_year * 10000 + ((period + 1) % per_year * (12 // per_year) + 1) * 100 + 1 AS INT) AS first_date_key,
       CAST((following - 1) // per_year * 10000 + ((following - 1) % per_year * (12 // per_year) + 1) * 100 + 1 AS INT) AS last_date_key,
       following - period - 1 AS n_missing, following - period - 1 - delivered AS n_undelivered
FROM holes
