-- Expected final registrations per month: what is known, times the growth of older months at every delay ahead.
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
           12 * (2026 - year(reg_date)) + 9 - month(reg_date) AS age,
           12 * (year(extracted_at) - year(reg_date)) + month(extracted_at) - month(reg_date) AS delay
    FROM ok WHERE reg_date BETWEEN DATE '2023-01-01' AND DATE '2026-09-30' AND extracted_at < TIMESTAMPTZ '2026-10-01 00:00:00+00'
),
growth AS (
    SELECT register, d, coalesce(count(*) FILTER (delay <= d) / nullif(count(*) FILTER (delay <= d - 1), 0), 1) AS growth
    FROM delays, range(1, 45) steps(d) WHERE age >= d GROUP BY ALL
),
known AS (SELECT register, year_month, age, count(*) AS n_known FROM delays GROUP BY ALL),
expected AS (
    SELECT k.*, n_known * coalesce((SELECT product(growth) FROM growth g WHERE g.register = k.register AND g.d > k.age), 1) AS n_expected
    FROM known k
)
SELECT register, year_month, n_known, n_expected, n_known / n_expected AS share_known FROM expected
