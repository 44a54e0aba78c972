-- Matches of two followed clubs whose logs give different scores.
WITH g AS (SELECT DISTINCT ON (event_id) * FROM goal_events),
score AS (SELECT s.competition, s.season, s.round, s.team, s.opponent,
                 count(g.event_id) FILTER (WHERE g.scoring_team = g.team) AS own,
                 count(g.event_id) FILTER (WHERE g.scoring_team <> g.team) AS other
          FROM (SELECT DISTINCT competition, season, round, team, opponent FROM match_schedule) s
          LEFT JOIN g ON g.competition = s.competition AND g.season = s.season AND g.round = s.round AND g.team = s.team
          GROUP BY ALL)
SELECT a.competition, a.season, a.round, a.team AS team_a, b.team AS team_b,
       a.own AS log_a_goals_a, a.other AS log_a_goals_b, b.other AS log_b_goals_a, b.own AS log_b_goals_b
FROM score a JOIN score b ON a.competition = b.competition AND a.season = b.season AND a.round = b.round AND a.team = b.opponent AND a.opponent = b.team
WHERE a.team < b.team AND (a.own <> b.other OR a.other <> b.own)
