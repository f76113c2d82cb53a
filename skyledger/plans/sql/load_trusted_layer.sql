SELECT name AS city, country, lat, lon, temp, temp_max, temp_min, main AS main_weather,
       description, clouds, cod, make_timestamp(dt * 1000000)::VARCHAR AS date_hour, timezone,
       main_feels_like, humidity, pressure,
       make_timestamp(sunrise * 1000000)::VARCHAR AS sunrise,
       make_timestamp(sunset * 1000000)::VARCHAR AS sunset,
       deg, speed, id, icon, weather_id, visibility
FROM raw_readings
