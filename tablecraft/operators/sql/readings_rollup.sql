-- Hourly and daily figures of each station's stored readings.
WITH s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY station, ts ORDER BY received_at, temperature NULLS FIRST, humidity NULLS FIRST, pressure NULLS FIRST) AS rn_
                          FROM readings WHERE ts IS NOT NULL) WHERE rn_ = 1),
v AS (SELECT station, ts, 'temperature' AS metric, temperature AS value FROM s
      UNION ALL SELECT station, ts, 'humidity', humidity FROM s
      UNION ALL SELECT station, ts, 'pressure', pressure FROM s),
b AS (SELECT *, 'hour' AS resolution, date_trunc('hour', ts) AS bucket_start FROM v
      UNION ALL SELECT *, 'day', CAST(date_trunc('day', ts) AS TIMESTAMPTZ) FROM v)
SELECT station, metric, resolution, bucket_start, count(value) AS n_values,
       arg_min(value, ts) FILTER (WHERE value IS NOT NULL) AS first_value, arg_max(value, ts) FILTER (WHERE value IS NOT NULL) AS last_value,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
FROM b GROUP BY station, metric, resolution, bucket_start
