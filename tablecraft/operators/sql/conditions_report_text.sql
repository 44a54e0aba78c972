-- Current-conditions figures of each station as text.
WITH s AS (SELECT station, ts, temperature, humidity, pressure FROM
        (SELECT *, row_number() OVER (PARTITION BY station, ts ORDER BY received_at, temperature, humidity, pressure) AS rn_ FROM readings WHERE ts IS NOT NULL) WHERE rn_ = 1),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY station ORDER BY ts DESC) r FROM s) WHERE r = 1),
d AS (SELECT s.station, date_trunc('day', timezone('UTC', l.ts)) AS day0, max(s.temperature) mx, min(s.temperature) mn
      FROM s JOIN l USING (station) WHERE timezone('UTC', s.ts) >= date_trunc('day', timezone('UTC', l.ts)) GROUP BY ALL)
SELECT l.station, strftime(timezone('UTC', l.ts), '%Y-%m-%d %H:%M:%S.%g') AS time_text,
  coalesce(CAST(l.temperature AS VARCHAR), 'None') AS temperature_text, coalesce(CAST(l.humidity AS VARCHAR), 'None') AS humidity_text,
  coalesce(CAST(l.pressure AS VARCHAR), 'None') AS pressure_text, coalesce(printf('%10.4f', d.mx), 'None') AS max_text,
  coalesce(printf('%10.4f', d.mn), 'None') AS min_text, strftime(d.day0, '%Y-%m-%d') AS day_text
FROM l JOIN d USING (station)
