SELECT name, temp_max, temp_min, dt_txt,
       (temp_max::DECIMAL(18, 6) - temp_min::DECIMAL(18, 6))::DOUBLE AS temp_spread
FROM forecast_history
WHERE temp_max IS NOT NULL AND temp_min IS NOT NULL
ORDER BY temp_spread DESC, name NULLS LAST, dt_txt NULLS LAST, temp_max DESC
LIMIT 1
