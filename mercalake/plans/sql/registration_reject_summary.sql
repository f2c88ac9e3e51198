-- Left-out registrations per register, reason and month of their window date.
WITH rej AS (
WITH regs AS (
    SELECT DISTINCT ON (register, reg_id) *
    FROM (SELECT 'light' AS register, * FROM light_regs UNION ALL SELECT 'heavy' AS register, * FROM heavy_regs)
),
w AS (
    SELECT * FROM regs
    WHERE CASE WHEN register = 'heavy' THEN logbook_date ELSE reg_date END >= DATE '2023-01-01'
      AND CASE WHEN register = 'heavy' THEN logbook_date ELSE reg_date END < DATE '2026-10-01'
),
listed AS (SELECT DISTINCT register, reg_id FROM cancel_reports)
SELECT register, reg_id, reason FROM (
    SELECT w.register, w.reg_id,
        CASE
            WHEN w.is_new IS DISTINCT FROM 1 THEN 'not_new'
            WHEN w.plate IS NULL THEN 'no_plate'
            WHEN NOT EXISTS (SELECT 1 FROM approvals a WHERE a.approval_code = w.approval_code) THEN 'no_approval'
            WHEN w.is_cancelled IS NULL
              OR (w.is_cancelled = 1 AND NOT EXISTS (SELECT 1 FROM listed l WHERE l.register = w.register AND l.reg_id = w.reg_id))
              THEN 'cancelled'
            WHEN w.register = 'heavy' AND (w.market_code IS NULL OR w.market_code NOT IN ('01', '02', '04')) THEN 'market_excluded'
        END AS reason
    FROM w
)
WHERE reason IS NOT NULL

),
w AS (
    SELECT DISTINCT register, reg_id,
           strftime(CASE WHEN register = 'heavy' THEN logbook_date ELSE reg_date END, '%Y-%m') AS year_month
    FROM (SELECT 'light' AS register, * FROM light_regs UNION ALL SELECT 'heavy' AS register, * FROM heavy_regs)
)
SELECT rej.register, rej.reason, w.year_month, count(*) AS n
FROM rej JOIN w ON rej.register = w.register AND rej.reg_id = w.reg_id
GROUP BY ALL
