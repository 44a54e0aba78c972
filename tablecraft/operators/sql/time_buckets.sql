-- 30-minute epoch-aligned buckets with the earliest reading's values.
WITH s AS (SELECT station, ts, temperature, humidity, pressure FROM
        (SELECT *, row_number() OVER (PARTITION BY station, ts ORDER BY received_at, temperature, humidity, pressure) AS rn_
         FROM readings WHERE ts IS NOT NULL) WHERE rn_ = 1),
b AS (SELECT *, timezone('UTC', TIMESTAMP '1970-01-01' + INTERVAL 30 MINUTE * CAST(floor(epoch_us(ts) / 1800000000.0) AS BIGINT)) AS bucket_start FROM s)
SELECT station, bucket_start, n_readings, temperature, humidity, pressure FROM
  (SELECT *, count(*) OVER (PARTITION BY station, bucket_start) AS n_readings,
          row_number() OVER (PARTITION BY station, bucket_start ORDER BY ts) AS r FROM b) WHERE r = 1
