-- In millionths of a degree, doubles hold every value, half and difference exactly.
WITH readings AS (
    SELECT id, dt, temp, round(temp * 1e6) AS scaled,
           median(round(temp * 1e6)) OVER (PARTITION BY id) AS centre
    FROM {{distinct_readings}}
    WHERE temp IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY id) >= 10
),
spreads AS (SELECT id, median(abs(scaled - centre)) AS spread FROM readings GROUP BY id)
SELECT id, dt, temp, centre / 1e6 AS median_temp, spread / 1e6 AS mad
FROM readings JOIN spreads USING (id)
WHERE spread > 0 AND abs(scaled - centre) > 5 * spread
