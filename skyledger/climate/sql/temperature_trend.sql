SELECT id, count(*) AS points,
       regr_slope(temp, date - DATE '2023-10-31') AS slope_per_day,
       regr_intercept(temp, date - DATE '2023-10-31') AS start_temp
FROM {{plausible_period_days}}
GROUP BY id
HAVING count(*) >= 5
