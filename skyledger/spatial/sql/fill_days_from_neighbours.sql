WITH RECURSIVE calendar AS (
    SELECT id, DATE '2023-10-31' + n::INT AS date FROM {{city_positions}}, range(30) AS days(n)
),
links AS MATERIALIZED (SELECT id, other FROM {{city_distances}} WHERE km <= 50),
known(id, date, temp, fill_round) USING KEY (id, date) AS (
    SELECT id, date, temp, 0 FROM calendar JOIN {{day_temperatures}} USING (id, date)
    UNION ALL
    SELECT l.id, k.date, avg(k.temp), max(k.fill_round) + 1
    FROM recurring.known AS k
    JOIN links AS l ON l.other = k.id
    ANTI JOIN recurring.known AS own ON own.id = l.id AND own.date = k.date
    GROUP BY l.id, k.date
)
SELECT id, date, temp, fill_round FROM calendar LEFT JOIN known USING (id, date)
