WITH days AS (
    SELECT id, date, if(bool_or(rainy), 'wet', 'dry') AS kind
    FROM {{distinct_readings}}
    GROUP BY ALL
),
marked AS (
    SELECT *, lag(date) OVER city = date - 1 AND lag(kind) OVER city = kind AS continues
    FROM days
    WINDOW city AS (PARTITION BY id ORDER BY date)
),
numbered AS (
    SELECT *, count(*) FILTER (NOT continues) OVER (PARTITION BY id ORDER BY date) AS spell
    FROM marked
)
SELECT id, min(date) AS first_date, max(date) AS last_date, kind, count(*)::INT AS spell_days
FROM numbered
GROUP BY id, kind, spell
