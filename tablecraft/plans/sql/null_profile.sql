-- Missing values per column of the goal log and readings.
SELECT 'goal_events' AS table_name, 'event_id' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "event_id" IS NULL) AS n_null, count(*) FILTER (WHERE "event_id" IS NULL) > 0 AS any_null, 100.0 * count(*) FILTER (WHERE "event_id" IS NULL) / count(*) AS null_pct FROM goal_events
UNION ALL
SELECT 'goal_events' AS table_name, 'competition' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "competition" IS NULL) AS n_null, count(*) FILTER (WHERE "competition" IS NULL) > 0 AS any_null, 100.0 * count(*) FILTER (WHERE "competition" IS NULL) / count(*) AS null_pct FROM goal_events
UNION ALL
SELECT 'goal_events' AS table_name, 'season' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "season" IS NULL) AS n_null, count(*) FILTER (WHERE "season" IS NULL) > 0 AS any_null, 100.0 * count(*) FILTER (WHERE "season" IS NULL) / count(*) AS null_pct FROM goal_events
UNION ALL
SELECT 'goal_events' AS table_name, 'team' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "team" IS NULL) AS n_null, count(*) FILTER (WHERE "team" IS NULL) > 0 AS any_null, 100.0 * count(*) FILTER (WHERE "team" IS NULL) / count(*) AS null_pct FROM goal_events
UNION ALL
SELECT 'goal_events' AS table_name, 'round' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "round" IS NULL) AS n_null, count(*) FILTER (WHERE "round" IS NULL) > 0 AS any_null, 100.0 * count(*) FILTER (WHERE "round" IS NULL) / count(*) AS null_pct FROM goal_events
UNION ALL
SELECT 'goal_events' AS table_name, 'venue' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "venue" IS NULL) AS n_null, count(*) FILTER (WHERE "venue" IS NULL) > 0 AS any_null, 100.0 * count(*) FILTER (WHERE "venue" IS NULL) / count(*) AS null_pct FROM goal_events
UNION ALL
SELECT 'goal_events' AS table_name, 'match_date' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "match_date" IS NULL) AS n_null, count(*) FILTER (WHERE "match_date" IS NULL) > 0 AS any_null, 100.0 * count(*) FILTER (WHERE "match_date" IS NULL) / count(*) AS null_pct FROM goal_events
UNION ALL
SELECT 'goal_events' AS table_name, 'opponent' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "opponent" IS NULL) AS n_null, count(*) FILTER (WHERE "opponent" IS NULL) > 0 AS any_null, 100.0 * count(*) FILTER (WHERE "opponent" IS NULL) / count(*) AS null_pct FROM goal_events
UNION ALL
SELECT 'goal_events' AS table_name, 'scoring_team' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "scoring_team" IS NULL) AS n_null, count(*) FILTER (WHERE "scoring_team" IS NULL) > 0 AS any_null, 100.0 * count(*) FILTER (WHERE "scoring_team" IS NULL) / count(*) AS null_pct FROM goal_events
UNION ALL
SELECT 'goal_events' AS table_name, 'scorer' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "scorer" IS NULL) AS n_null, count(*) FILTER (WHERE "scorer" IS NULL) > 0 AS any_null, 100.0 * count(*) FILTER (WHERE "scorer" IS NULL) / count(*) AS null_pct FROM goal_events
UNION ALL
SELECT 'goal_events' AS table_name, 'minute' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "minute" IS NULL) AS n_null, count(*) FILTER (WHERE "minute" IS NULL) > 0 AS any_null, 100.0 * count(*) FILTER (WHERE "minute" IS NULL) / count(*) AS null_pct FROM goal_events
UNION ALL
SELECT 'goal_events' AS table_name, 'added_minute' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "added_minute" IS NULL) AS n_null, count(*) FILTER (WHERE "added_minute" IS NULL) > 0 AS any_null, 100.0 * count(*) FILTER (WHERE "added_minute" IS NULL) / count(*) AS null_pct FROM goal_events
UNION ALL
SELECT 'goal_events' AS table_name, 'assist' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "assist" IS NULL) AS n_null, count(*) FILTER (WHERE "assist" IS NULL) > 0 AS any_null, 100.0 * count(*) FILTER (WHERE "assist" IS NULL) / count(*) AS null_pct FROM goal_events
UNION ALL
SELECT 'goal_events' AS table_name, 'set_piece' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "set_piece" IS NULL) AS n_null, count(*) FILTER (WHERE "set_piece" IS NULL) > 0 AS any_null, 100.0 * count(*) FILTER (WHERE "set_piece" IS NULL) / count(*) AS null_pct FROM goal_events
UNION ALL
SELECT 'goal_events' AS table_name, 'body_part' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "body_part" IS NULL) AS n_null, count(*) FILTER (WHERE "body_part" IS NULL) > 0 AS any_null, 100.0 * count(*) FILTER (WHERE "body_part" IS NULL) / count(*) AS null_pct FROM goal_events
UNION ALL
SELECT 'goal_events' AS table_name, 'zone' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "zone" IS NULL) AS n_null, count(*) FILTER (WHERE "zone" IS NULL) > 0 AS any_null, 100.0 * count(*) FILTER (WHERE "zone" IS NULL) / count(*) AS null_pct FROM goal_events
UNION ALL
SELECT 'goal_events' AS table_name, 'side' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "side" IS NULL) AS n_null, count(*) FILTER (WHERE "side" IS NULL) > 0 AS any_null, 100.0 * count(*) FILTER (WHERE "side" IS NULL) / count(*) AS null_pct FROM goal_events
UNION ALL
SELECT 'readings', 'station', count(*), count(*) FILTER (WHERE "station" IS NULL), count(*) FILTER (WHERE "station" IS NULL) > 0, 100.0 * count(*) FILTER (WHERE "station" IS NULL) / count(*) FROM readings
UNION ALL
SELECT 'readings', 'ts', count(*), count(*) FILTER (WHERE "ts" IS NULL), count(*) FILTER (WHERE "ts" IS NULL) > 0, 100.0 * count(*) FILTER (WHERE "ts" IS NULL) / count(*) FROM readings
UNION ALL
SELECT 'readings', 'temperature', count(*), count(*) FILTER (WHERE "temperature" IS NULL), count(*) FILTER (WHERE "temperature" IS NULL) > 0, 100.0 * count(*) FILTER (WHERE "temperature" IS NULL) / count(*) FROM readings
UNION ALL
SELECT 'readings', 'humidity', count(*), count(*) FILTER (WHERE "humidity" IS NULL), count(*) FILTER (WHERE "humidity" IS NULL) > 0, 100.0 * count(*) FILTER (WHERE "humidity" IS NULL) / count(*) FROM readings
UNION ALL
SELECT 'readings', 'pressure', count(*), count(*) FILTER (WHERE "pressure" IS NULL), count(*) FILTER (WHERE "pressure" IS NULL) > 0, 100.0 * count(*) FILTER (WHERE "pressure" IS NULL) / count(*) FROM readings
UNION ALL
SELECT 'readings', 'received_at', count(*), count(*) FILTER (WHERE "received_at" IS NULL), count(*) FILTER (WHERE "received_at" IS NULL) > 0, 100.0 * count(*) FILTER (WHERE "received_at" IS NULL) / count(*) FROM readings
