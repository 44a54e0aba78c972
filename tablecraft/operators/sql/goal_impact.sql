-- Per scorer: goals, first goals, equalisers, goals at a level score, and the last of those in matches won.
WITH g AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id) AS rn_ FROM goal_events) WHERE rn_ = 1),
o AS (SELECT *, coalesce(scoring_team = team, false) AS ours FROM g),
s AS (
  SELECT a.event_id, a.competition, a.season, a.team, a.round, a.scorer, a.ours,
         count(b.event_id) FILTER (b.event_id < a.event_id) AS earlier,
         count(b.event_id) FILTER (b.event_id < a.event_id AND b.ours) - count(b.event_id) FILTER (b.event_id < a.event_id AND NOT b.ours) AS lead,
         count(b.event_id) FILTER (b.ours) > count(b.event_id) FILTER (NOT b.ours) AS won
  FROM o a JOIN o b ON a.competition IS NOT DISTINCT FROM b.competition AND a.season IS NOT DISTINCT FROM b.season
       AND a.team IS NOT DISTINCT FROM b.team AND a.round IS NOT DISTINCT FROM b.round
  GROUP BY ALL),
w AS (SELECT max(event_id) AS event_id FROM s WHERE ours AND won AND lead = 0 GROUP BY competition, season, team, round)
SELECT competition, season, team, scorer, count(*) AS goals, count(*) FILTER (earlier = 0) AS first_goals, count(*) FILTER (lead = -1) AS equalisers,
       count(*) FILTER (lead = 0) AS lead_goals, count(*) FILTER (event_id IN (SELECT event_id FROM w)) AS winning_goals
FROM s WHERE ours GROUP BY competition, season, team, scorer
