-- Registrations per register, month and months until extraction, with the share reached so far.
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
),
delays AS (
    SELECT register, strftime(reg_date, '%Y-%m') AS year_month,
           CAST(12 * (year(extracted_at) - year(reg_date)) + month(extracted_at) - month(reg_date) AS INTEGER) AS delay_months,
           count(*) AS n
    FROM ok WHERE reg_date IS NOT NULL GROUP BY ALL
)
SELECT *, CAST(sum(n) OVER (PARTITION BY register, year_month ORDER BY delay_months) AS BIGINT) AS n_so_far,
       sum(n) OVER (PARTITION BY register, year_month ORDER BY delay_months) / sum(n) OVER (PARTITION BY register, year_month) AS share_so_far
FROM delays
