-- Per configured commodity code: presence, months with values, first and last month.
WITH cfg(code, indicator_id) AS (
    VALUES ('PGOLD', 24), ('PCOPP', 25), ('PSILVER', 26), ('PGASO', 27), ('POILAPSP', 28), ('PALUM', 29),
           ('PNGAS', 30), ('PIORECR', 31), ('PLITH', 32), ('PCOBA', 33), ('PREODOM', 34)
),
months AS (
    SELECT commodity_code AS code,
           TRY_CAST(left(time_period, 4) AS INT) * 10000 + TRY_CAST(right(time_period, 2) AS INT) * 100 + 1 AS k
    FROM commodity_prices
    WHERE regexp_matches(time_period, '^[0-9]{4}-M(0[1-9]|1[0-2])$') AND obs_value IS NOT NULL AND NOT isnan(obs_value)
)
SELECT c.code, c.indicator_id,
       EXISTS (SELECT 1 FROM commodity_prices p WHERE p.commodity_code = c.code) AS present,
       (SELECT count(DISTINCT k) FROM months m WHERE m.code = c.code) AS n_months,
       (SELECT min(k) FROM months m WHERE m.code = c.code) AS first_date_key,
       (SELECT max(k) FROM months m WHERE m.code = c.code) AS last_date_key
FROM cfg c
