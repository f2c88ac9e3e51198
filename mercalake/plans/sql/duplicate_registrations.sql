-- Registry ids delivered more than once within a register.
WITH r AS (SELECT 'light' AS register, * FROM light_regs UNION ALL SELECT 'heavy' AS register, * FROM heavy_regs)
SELECT register, reg_id, count(*) AS copies,
       count(DISTINCT (plate, approval_code, market_code, is_new, is_cancelled, reg_date, logbook_date, extracted_at)) = 1 AS identical
FROM r GROUP BY register, reg_id HAVING count(*) > 1
