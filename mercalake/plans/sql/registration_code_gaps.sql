-- Registry codes that match no approval, market or fuel, with the registrations carrying them.
WITH regs AS (
    SELECT DISTINCT ON (register, reg_id) *
    FROM (SELECT 'light' AS register, * FROM light_regs UNION ALL SELECT 'heavy' AS register, * FROM heavy_regs)
)
SELECT register, 'approval' AS kind, approval_code AS code, count(*) AS n
FROM regs r WHERE NOT EXISTS (SELECT 1 FROM approvals a WHERE a.approval_code = r.approval_code)
GROUP BY ALL
UNION ALL
SELECT register, 'market', market_code, count(*)
FROM regs r WHERE NOT EXISTS (SELECT 1 FROM markets m WHERE m.market_code = r.market_code)
GROUP BY ALL
UNION ALL
SELECT register, 'fuel', code, count(*) FROM (
    SELECT r.register, CASE WHEN r.register = 'heavy' THEN a.heavy_fuel_code ELSE a.light_fuel_code END AS code
    FROM regs r JOIN approvals a ON a.approval_code = r.approval_code
) x
WHERE NOT EXISTS (SELECT 1 FROM fuels f WHERE f.fuel_code = x.code)
GROUP BY ALL
