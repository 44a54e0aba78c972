-- Temperature range since midnight UTC of each station's latest reading.
WITH s AS (SELECT station, ts, temperature, humidity, pressure FROM
        (SELECT *, row_number() OVER (PARTITION BY station, ts ORDER BY received_at, temperature, humidity, pressure) AS rn_
         FROM readings WHERE ts IS NOT NULL) WHERE rn_ = 1),
d AS (SELECT station, date_trunc('day', timezone('UTC', max(ts))) AS day0 FROM s GROUP BY station)
SELECT s.station, timezone('UTC', d.day0) AS day_start, max(temperature) AS max_temperature,
       min(temperature) AS min_temperature, count(*) AS n_readings
FROM s JOIN d ON s.station = d.station AND timezone('UTC', s.ts) >= d.day0
GROUP BY s.station, d.day0
