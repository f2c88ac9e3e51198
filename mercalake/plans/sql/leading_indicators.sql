-- Correlation of every monthly statistic's yearly change with that of registrations up to a year later.
WITH rows AS (
    SELECT dataflow, series_key, CAST(left(time_period, 4) AS INT) * 12 + CAST(right(time_period, 2) AS INT) AS month, landed_at,
           CASE WHEN regexp_matches(regexp_replace(obs_value, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
                THEN CAST(regexp_replace(obs_value, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS value
    FROM sdmx_obs WHERE regexp_matches(time_period, '^[0-9]{4}-M?(0[1-9]|1[0-2])$')
),
stat AS (
    SELECT * FROM rows
    QUALIFY row_number() OVER (PARTITION BY dataflow, series_key, month ORDER BY landed_at DESC, value DESC NULLS LAST) = 1
),
days AS (SELECT try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS day, value FROM warehouse_regs),
regs AS (SELECT year(day) * 12 + month(day) AS month, sum(value) AS value FROM days WHERE day IS NOT NULL GROUP BY ALL),
stat_change AS (
    SELECT n.dataflow, n.series_key, n.month, n.value / nullif(b.value, 0) - 1 AS change
    FROM stat n JOIN stat b ON n.dataflow = b.dataflow AND n.series_key = b.series_key AND b.month = n.month - 12
),
regs_change AS (
    SELECT n.month, n.value / nullif(b.value, 0) - 1 AS change FROM regs n JOIN regs b ON b.month = n.month - 12
)
SELECT s.dataflow, s.series_key, CAST(lag AS INT) AS lag, count(*) AS n,
       CASE WHEN min(s.change) < max(s.change) AND min(r.change) < max(r.change) THEN corr(s.change, r.change) END AS correlation
FROM stat_change s, range(0, 13) lags(lag) JOIN regs_change r ON r.month = s.month + lag
WHERE s.change IS NOT NULL AND r.change IS NOT NULL
GROUP BY ALL HAVING count(*) >= 24
