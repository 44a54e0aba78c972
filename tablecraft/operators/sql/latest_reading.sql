-- Latest stored reading per station.
WITH s AS (SELECT station, ts, temperature, humidity, pressure FROM
        (SELECT *, row_number() OVER (PARTITION BY station, ts ORDER BY received_at, temperature, humidity, pressure) AS rn_
         FROM readings WHERE ts IS NOT NULL) WHERE rn_ = 1)
SELECT station, ts, temperature, humidity, pressure FROM
  (SELECT *, row_number() OVER (PARTITION BY station ORDER BY ts DESC) AS r FROM s) WHERE r = 1
