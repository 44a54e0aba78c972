-- Alert state transitions, evaluated on a dense spine of every whole minute.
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
       UNION ALL SELECT station, 'humidity', tick, h_max, h_min, h_n, h_max > 75 FROM st WHERE h_n > 0),
bounds AS (SELECT station, date_trunc('minute', timezone('UTC', min(ts))) + INTERVAL 1 MINUTE AS t0,
                  date_trunc('minute', timezone('UTC', max(ts))) + INTERVAL 5 MINUTE AS t1 FROM s GROUP BY station),
spine AS (SELECT b.station, r.rule, timezone('UTC', t.tick) AS tick
          FROM bounds b, (VALUES ('temperature'), ('pressure'), ('humidity')) r(rule),
               LATERAL (SELECT unnest(generate_series(b.t0, b.t1, INTERVAL 1 MINUTE)) AS tick) t),
ev AS (SELECT sp.station, sp.rule, sp.tick,
              CASE WHEN rw.breach IS NULL THEN 'n' WHEN rw.breach THEN 'b' ELSE 'c' END AS status
       FROM spine sp LEFT JOIN rw ON rw.station = sp.station AND rw.rule = sp.rule AND rw.tick = sp.tick),
runs AS (SELECT *, sum(CASE WHEN status = 'b' THEN 0 ELSE 1 END) OVER (PARTITION BY station, rule ORDER BY tick) AS grp FROM ev),
cnt AS (SELECT *, CASE WHEN status = 'b' THEN row_number() OVER (PARTITION BY station, rule, grp ORDER BY tick)
                         - CASE WHEN first_value(status) OVER (PARTITION BY station, rule, grp ORDER BY tick) = 'b' THEN 0 ELSE 1 END
                       ELSE 0 END AS breach_ticks FROM runs),
sts AS (SELECT station, rule, tick, CAST(breach_ticks AS INTEGER) AS breach_ticks,
               CASE WHEN status = 'n' THEN 'no_data' WHEN status = 'c' THEN 'ok' WHEN breach_ticks >= 6 THEN 'alerting' ELSE 'pending' END AS state
        FROM cnt),
tr AS (SELECT *, lag(state) OVER (PARTITION BY station, rule ORDER BY tick) AS prev FROM sts)
SELECT station, rule, tick, state, breach_ticks FROM tr WHERE prev IS NULL OR prev <> state
