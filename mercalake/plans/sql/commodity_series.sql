-- Monthly prices of the eleven configured commodities, rounded half to even to 2 decimals.
WITH cfg(code, indicator_id) AS (
    VALUES ('PGOLD', 24), ('PCOPP', 25), ('PSILVER', 26), ('PGASO', 27), ('POILAPSP', 28), ('PALUM', 29),
           ('PNGAS', 30), ('PIORECR', 31), ('PLITH', 32), ('PCOBA', 33), ('PREODOM', 34)
)
SELECT c.indicator_id,
       TRY_CAST(left(p.time_period, 4) AS INT) * 10000 + TRY_CAST(right(p.time_period, 2) AS INT) * 100 + 1 AS date_key,
       2 AS vehicle_type_id,
       max(CASE WHEN p.obs_value IS NOT NULL AND NOT isnan(p.obs_value) THEN round_even(p.obs_value * 100, 0) / 100 END) AS value
FROM commodity_prices p JOIN cfg c ON p.commodity_code = c.code
WHERE regexp_matches(p.time_period, '^[0-9]{4}-M(0[1-9]|1[0-2])$')
GROUP BY 1, 2
