SELECT id,
       (row_number() OVER (PARTITION BY id ORDER BY round(km, 3), other))::INT AS neighbour_rank,
       other AS neighbour_id, round(km, 3) AS distance_km
FROM {{city_distances}}
QUALIFY neighbour_rank <= 3
