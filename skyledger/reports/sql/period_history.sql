-- The history rows whose slot lies in the report period.
SELECT *, make_timestamp(dt * 1000000)::DATE AS date
FROM forecast_history
WHERE dt >= epoch(DATE '2023-10-31') AND dt < epoch(DATE '2023-11-30')
