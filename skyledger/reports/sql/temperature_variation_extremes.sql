SELECT side, name, dif_temp
FROM {{city_figures}}, (VALUES ('highest', -1), ('lowest', 1)) AS sides(side, direction)
WHERE dif_temp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY side ORDER BY dif_temp * direction, name NULLS LAST) = 1
ORDER BY side
