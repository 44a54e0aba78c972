-- Rows per non-null value of the goal log's categorical columns.
SELECT 'venue' AS column_name, "venue" AS value, count(*) AS n FROM goal_events WHERE "venue" IS NOT NULL GROUP BY "venue"
UNION ALL
SELECT 'set_piece' AS column_name, "set_piece" AS value, count(*) AS n FROM goal_events WHERE "set_piece" IS NOT NULL GROUP BY "set_piece"
UNION ALL
SELECT 'body_part' AS column_name, "body_part" AS value, count(*) AS n FROM goal_events WHERE "body_part" IS NOT NULL GROUP BY "body_part"
UNION ALL
SELECT 'zone' AS column_name, "zone" AS value, count(*) AS n FROM goal_events WHERE "zone" IS NOT NULL GROUP BY "zone"
UNION ALL
SELECT 'side' AS column_name, "side" AS value, count(*) AS n FROM goal_events WHERE "side" IS NOT NULL GROUP BY "side"
UNION ALL
SELECT 'scoring_team' AS column_name, "scoring_team" AS value, count(*) AS n FROM goal_events WHERE "scoring_team" IS NOT NULL GROUP BY "scoring_team"
