-- Daily counts of new valid registrations by register, market name, fuel name and day.
WITH regs AS (
    SELECT DISTINCT ON (register, reg_id) *
    FROM (
        SELECT 'light' AS register, * FROM light_regs
        UNION ALL
        SELECT 'heavy' AS register, * FROM heavy_regs
    )
),
listed AS (SELECT DISTINCT register, reg_id FROM cancel_reports),
ok AS (
    SELECT r.*, a.heavy_fuel_code, a.light_fuel_code
    FROM regs r
    JOIN approvals a ON a.approval_code = r.approval_code
    LEFT JOIN listed l ON l.register = r.register AND l.reg_id = r.reg_id
    WHERE r.is_new = 1
      AND r.plate IS NOT NULL
      AND (r.is_cancelled = 0 OR (r.is_cancelled = 1 AND l.reg_id IS NOT NULL))
      AND CASE WHEN r.register = 'heavy' THEN r.logbook_date ELSE r.reg_date END >= DATE '2023-01-01'
      AND CASE WHEN r.register = 'heavy' THEN r.logbook_date ELSE r.reg_date END < DATE '2026-10-01'
      AND (r.register = 'light' OR r.market_code IN ('01', '02', '04'))
)
SELECT ok.register, m.market_name, coalesce(f.fuel_name, 'ND') AS fuel_name, ok.reg_date,
       count(*) AS n,
       CAST(strftime(ok.reg_date, '%Y%m%d') AS INTEGER) AS date_key
FROM ok
LEFT JOIN fuels f
  ON f.fuel_code = CASE WHEN ok.register = 'heavy' THEN ok.heavy_fuel_code ELSE ok.light_fuel_code END
LEFT JOIN markets m ON m.market_code = ok.market_code
GROUP BY ALL
