-- Fuel, market and vehicle-type members with the ids the registration fact uses.
SELECT 'fuel' AS dimension, CAST(row_number() OVER (ORDER BY CAST(fuel_name AS BLOB)) - 1 AS INTEGER) AS id,
       min(fuel_code) AS code, fuel_name AS name
FROM fuels GROUP BY fuel_name
UNION ALL SELECT 'fuel', 99, 'ND', 'NON DEFINITO'
UNION ALL SELECT 'market', CAST(market_code AS INTEGER), market_code, market_name FROM markets
UNION ALL SELECT 'market', 99, NULL, 'SCONOSCIUTO'
UNION ALL SELECT 'vehicle_type', 0, NULL, 'Autovetture'
UNION ALL SELECT 'vehicle_type', 1, NULL, 'Autocarri'
UNION ALL SELECT 'vehicle_type', 2, NULL, 'Non applicabile'
