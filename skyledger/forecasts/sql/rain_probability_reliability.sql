WITH outcomes AS (
    SELECT f.pop, r.rainy::INT AS outcome
    FROM {{distinct_forecasts}} AS f
    JOIN {{distinct_readings}} AS r ON r.id = f.city_id AND r.dt BETWEEN f.dt - 5400 AND f.dt + 5400
    WHERE f.pop BETWEEN 0 AND 1
    QUALIFY row_number() OVER (
        PARTITION BY f.city_id, f.issued_at, f.dt ORDER BY abs(r.dt - f.dt), r.dt
    ) = 1
)
SELECT least(floor(pop::VARCHAR::DECIMAL(30, 20) * 10), 9)::INT AS band, count(*) AS forecasts,
       avg(pop) AS mean_pop, avg(outcome) AS rain_rate, avg((pop - outcome) ^ 2) AS brier
FROM outcomes
GROUP BY ALL
