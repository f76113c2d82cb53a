WITH days AS {{day_temperatures}}
SELECT own.id, own.date, own.temp AS day_temp, count(*) AS neighbours,
       median(near.temp) AS neighbour_median,
       round(abs(own.temp - median(near.temp)), 6) > 5 AS suspect
FROM days AS own
JOIN {{city_distances}} AS d ON d.id = own.id AND d.km <= 50
JOIN days AS near ON near.id = d.other AND near.date = own.date
GROUP BY own.id, own.date, own.temp
HAVING count(*) >= 3
