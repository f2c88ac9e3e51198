-- Registration fact as published, flag named latest.
SELECT date_key, market_id, fuel_id, value, is_latest AS latest FROM warehouse_regs
