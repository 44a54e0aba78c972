-- Stored readings of the six hours before 2024-04-01 00:00 UTC, both ends included.
WITH s AS (SELECT station, ts, temperature, humidity, pressure FROM
        (SELECT *, row_number() OVER (PARTITION BY station, ts ORDER BY received_at, temperature, humidity, pressure) AS rn_
         FROM readings WHERE ts IS NOT NULL) WHERE rn_ = 1)
SELECT * FROM s WHERE timezone('UTC', ts) BETWEEN TIMESTAMP '2024-03-31 18:00:00' AND TIMESTAMP '2024-04-01 00:00:00'
