-- Last non-null value, min, max, range and count per station and metric over the range.
WITH s AS (SELECT station, ts, temperature, humidity, pressure FROM
        (SELECT *, row_number() OVER (PARTITION BY station, ts ORDER BY received_at, temperature, humidity, pressure) AS rn_
         FROM readings WHERE ts IS NOT NULL) WHERE rn_ = 1),
r AS (SELECT * FROM s WHERE timezone('UTC', ts) BETWEEN TIMESTAMP '2024-03-31 18:00:00' AND TIMESTAMP '2024-04-01 00:00:00'),
l AS (SELECT station, ts, 'temperature' AS metric, temperature AS value FROM r
      UNION ALL SELECT station, ts, 'humidity', humidity FROM r
      UNION ALL SELECT station, ts, 'pressure', pressure FROM r)
SELECT station, metric, arg_max(value, ts) FILTER (WHERE value IS NOT NULL) AS last_value,
       min(value) AS min_value, max(value) AS max_value, max(value) - min(value) AS value_range, count(value) AS n_values
FROM l GROUP BY station, metric
