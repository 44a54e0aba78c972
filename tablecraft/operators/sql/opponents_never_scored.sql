-- Opponents that never appear as a scoring team in the same club-season log.
SELECT DISTINCT competition, season, team, opponent FROM goal_events
EXCEPT
SELECT DISTINCT competition, season, team, scoring_team FROM goal_events
