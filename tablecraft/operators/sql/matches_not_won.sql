-- Draws and losses numbered by opponent, venue and round.
WITH g AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id) AS rn_ FROM goal_events) WHERE rn_ = 1),
c AS (SELECT competition, season, team, round,
             count(*) FILTER (WHERE scoring_team = team) AS gf,
             count(*) FILTER (WHERE scoring_team <> team) AS ga
      FROM g GROUP BY competition, season, team, round),
r AS (SELECT s.competition, s.season, s.team, s.round, s.match_date, s.venue, s.opponent,
             CAST(coalesce(gf, 0) AS BIGINT) AS goals_for, CAST(coalesce(ga, 0) AS BIGINT) AS goals_against,
             CAST(coalesce(gf, 0) - coalesce(ga, 0) AS BIGINT) AS goal_diff,
             CASE WHEN coalesce(gf, 0) > coalesce(ga, 0) THEN 'V' WHEN coalesce(gf, 0) = coalesce(ga, 0) THEN 'E' ELSE 'D' END AS result,
             CAST(CASE WHEN coalesce(gf, 0) > coalesce(ga, 0) THEN 3 WHEN coalesce(gf, 0) = coalesce(ga, 0) THEN 1 ELSE 0 END AS INTEGER) AS points
      FROM match_schedule s LEFT JOIN c USING (competition, season, team, round))
SELECT competition, season, team, round, venue, opponent, result,
       CAST(row_number() OVER (PARTITION BY competition, season, team ORDER BY opponent, venue, round) AS INTEGER) AS order_no
FROM r WHERE result IN ('E', 'D')
