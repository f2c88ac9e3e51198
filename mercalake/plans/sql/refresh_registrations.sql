-- Merged registration fact with the latest flag on the newest month of the merged table.
WITH merged AS (
WITH facts AS (
WITH counts AS (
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

),
fuel_ids AS (
    SELECT fuel_name, CAST(row_number() OVER (ORDER BY CAST(fuel_name AS BLOB)) - 1 AS INTEGER) AS fuel_id
    FROM (SELECT DISTINCT fuel_name FROM fuels)
)
SELECT c.register, c.date_key,
       CASE WHEN c.fuel_name = 'ND' THEN 99 ELSE coalesce(f.fuel_id, 99) END AS fuel_id,
       CASE WHEN c.market_name IS NULL THEN 99 ELSE coalesce(TRY_CAST(m.market_code AS INTEGER), 99) END AS market_id,
       c.n AS value
FROM counts c
LEFT JOIN fuel_ids f ON f.fuel_name = c.fuel_name
LEFT JOIN markets m ON m.market_name = c.market_name
WHERE c.date_key IS NOT NULL AND c.date_key > 19900101

),
batch AS (SELECT date_key, fuel_id, market_id, sum(value) AS value FROM facts GROUP BY ALL)
SELECT coalesce(t.date_key, b.date_key) AS date_key, coalesce(t.fuel_id, b.fuel_id) AS fuel_id,
       coalesce(t.market_id, b.market_id) AS market_id,
       CASE WHEN b.date_key IS NOT NULL THEN b.value ELSE t.value END AS value,
       CASE WHEN t.date_key IS NOT NULL THEN t.is_latest ELSE false END AS is_latest
FROM warehouse_regs t
FULL OUTER JOIN batch b ON t.date_key = b.date_key AND t.fuel_id = b.fuel_id AND t.market_id = b.market_id

),
d AS (SELECT *, try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS day FROM merged),
newest AS (SELECT max(year(day) * 100 + month(day)) AS ym FROM d WHERE day IS NOT NULL)
SELECT date_key, fuel_id, market_id, value,
       coalesce(year(day) * 100 + month(day) = (SELECT ym FROM newest), false) AS is_latest
FROM d
