-- Dashboard colour bands of temperature and humidity.
WITH s AS (SELECT station, ts, temperature, humidity, pressure FROM
        (SELECT *, row_number() OVER (PARTITION BY station, ts ORDER BY received_at, temperature, humidity, pressure) AS rn_
         FROM readings WHERE ts IS NOT NULL) WHERE rn_ = 1)
SELECT station, ts, temperature,
       CASE WHEN temperature IS NULL THEN NULL WHEN temperature >= 40 THEN 'semi-dark-red' WHEN temperature >= 30 THEN 'semi-dark-orange'
            WHEN temperature >= 20 THEN 'semi-dark-yellow' ELSE 'semi-dark-blue' END AS temperature_band,
       humidity,
       CASE WHEN humidity IS NULL THEN NULL WHEN humidity >= 75 THEN 'red' WHEN humidity >= 50 THEN '#EAB839' ELSE 'green' END AS humidity_band
FROM s
