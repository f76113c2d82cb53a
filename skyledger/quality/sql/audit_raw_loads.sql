WITH sightings AS (
    SELECT loaded_at, count(*) AS n, id IS NOT NULL AND dt IS NOT NULL AS keyed,
           loaded_at = min(loaded_at) OVER (PARTITION BY id, dt) AS is_first,
           floor(epoch_us(loaded_at) / 1000000) - dt AS delay
    FROM raw_readings
    GROUP BY id, dt, loaded_at
)
SELECT loaded_at, sum(n)::BIGINT AS row_count, sum(if(keyed, 0, n))::BIGINT AS keyless_rows,
       count(*) FILTER (keyed AND is_first) AS new_readings,
       count(*) FILTER (keyed AND NOT is_first) AS repeated_readings,
       count(*) FILTER (keyed AND is_first AND delay > 6 * 86400) AS late_readings,
       median(delay) FILTER (keyed AND is_first) AS median_lag_seconds
FROM sightings
GROUP BY loaded_at
