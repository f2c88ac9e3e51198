-- Both registers as one table, one row per (register, reg_id).
SELECT DISTINCT * FROM (
    SELECT 'light' AS register, * FROM light_regs UNION ALL SELECT 'heavy' AS register, * FROM heavy_regs
)
