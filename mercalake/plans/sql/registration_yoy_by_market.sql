-- Monthly registrations per market beside the same month of the previous year.
WITH m AS (
    SELECT market_id, strftime(day, '%Y-%m') AS year_month, sum(value) AS total
    FROM (SELECT *, try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS day FROM warehouse_regs)
    WHERE day IS NOT NULL GROUP BY ALL
)
SELECT a.market_id, a.year_month, a.total, b.total AS prior_year_total,
       CASE WHEN b.total <> 0 THEN a.total / b.total - 1 END AS yoy_change
FROM m a LEFT JOIN m b
  ON a.market_id = b.market_id
 AND b.year_month = strftime(strptime(a.year_month || '-01', '%Y-%m-%d') - INTERVAL 12 MONTH, '%Y-%m')
