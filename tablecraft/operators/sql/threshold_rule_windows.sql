-- Breaching five-minute windows per station, rule and tick.
WITH s AS (SELECT station, ts, temperature, humidity, pressure FROM
        (SELECT *, row_number() OVER (PARTITION BY station, ts ORDER BY received_at, temperature, humidity, pressure) AS rn_
         FROM readings WHERE ts IS NOT NULL) WHERE rn_ = 1),
x AS (SELECT station, timezone('UTC', date_trunc('minute', timezone('UTC', ts)) + k * INTERVAL 1 MINUTE) AS tick,
             temperature, humidity, pressure
      FROM s, range(1, 6) t(k)),
st AS (SELECT station, tick,
              max(temperature) AS t_max, min(temperature) AS t_min, count(temperature) AS t_n,
              max(humidity) AS h_max, min(humidity) AS h_min, count(humidity) AS h_n,
              max(pressure) AS p_max, min(pressure) AS p_min, count(pressure) AS p_n
       FROM x GROUP BY station, tick),
rw AS (SELECT station, 'temperature' AS rule, tick, t_max AS max_value, t_min AS min_value, t_n AS n_values, t_max > 23 AS breach FROM st WHERE t_n > 0
       UNION ALL SELECT station, 'pressure', tick, p_max, p_min, p_n, p_max > 1100 OR p_min < 900 FROM st WHERE p_n > 0
       UNION ALL SELECT station, 'humidity', tick, h_max, h_min, h_n, h_max > 75 FROM st WHERE h_n > 0)
SELECT station, rule, tick, max_value, min_value, n_values FROM rw WHERE breach
