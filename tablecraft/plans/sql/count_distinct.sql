-- Exact distinct values per goal-log column; a null counts as one value.
SELECT 'event_id' AS column_name, count(DISTINCT "event_id") + CAST(max(CASE WHEN "event_id" IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM goal_events
UNION ALL
SELECT 'competition' AS column_name, count(DISTINCT "competition") + CAST(max(CASE WHEN "competition" IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM goal_events
UNION ALL
SELECT 'season' AS column_name, count(DISTINCT "season") + CAST(max(CASE WHEN "season" IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM goal_events
UNION ALL
SELECT 'team' AS column_name, count(DISTINCT "team") + CAST(max(CASE WHEN "team" IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM goal_events
UNION ALL
SELECT 'round' AS column_name, count(DISTINCT "round") + CAST(max(CASE WHEN "round" IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM goal_events
UNION ALL
SELECT 'venue' AS column_name, count(DISTINCT "venue") + CAST(max(CASE WHEN "venue" IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM goal_events
UNION ALL
SELECT 'match_date' AS column_name, count(DISTINCT "match_date") + CAST(max(CASE WHEN "match_date" IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM goal_events
UNION ALL
SELECT 'opponent' AS column_name, count(DISTINCT "opponent") + CAST(max(CASE WHEN "opponent" IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM goal_events
UNION ALL
SELECT 'scoring_team' AS column_name, count(DISTINCT "scoring_team") + CAST(max(CASE WHEN "scoring_team" IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM goal_events
UNION ALL
SELECT 'scorer' AS column_name, count(DISTINCT "scorer") + CAST(max(CASE WHEN "scorer" IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM goal_events
UNION ALL
SELECT 'minute' AS column_name, count(DISTINCT "minute") + CAST(max(CASE WHEN "minute" IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM goal_events
UNION ALL
SELECT 'added_minute' AS column_name, count(DISTINCT "added_minute") + CAST(max(CASE WHEN "added_minute" IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM goal_events
UNION ALL
SELECT 'assist' AS column_name, count(DISTINCT "assist") + CAST(max(CASE WHEN "assist" IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM goal_events
UNION ALL
SELECT 'set_piece' AS column_name, count(DISTINCT "set_piece") + CAST(max(CASE WHEN "set_piece" IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM goal_events
UNION ALL
SELECT 'body_part' AS column_name, count(DISTINCT "body_part") + CAST(max(CASE WHEN "body_part" IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM goal_events
UNION ALL
SELECT 'zone' AS column_name, count(DISTINCT "zone") + CAST(max(CASE WHEN "zone" IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM goal_events
UNION ALL
SELECT 'side' AS column_name, count(DISTINCT "side") + CAST(max(CASE WHEN "side" IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM goal_events
