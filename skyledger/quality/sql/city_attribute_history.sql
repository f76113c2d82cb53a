WITH states AS (
    SELECT id, dt, max({'name': name, 'timezone': timezone, 'lat': lat, 'lon': lon}) AS state
    FROM raw_readings
    WHERE COLUMNS(['id', 'dt', 'name', 'timezone', 'lat', 'lon']) IS NOT NULL
    GROUP BY id, dt
),
changes AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY dt)
)
SELECT id, (row_number() OVER city)::INT AS version,
       state.name AS name, state.timezone AS timezone, state.lat AS lat, state.lon AS lon,
       to_timestamp(dt) AS valid_from, to_timestamp(lead(dt) OVER city) AS valid_to
FROM changes
WINDOW city AS (PARTITION BY id ORDER BY dt)
