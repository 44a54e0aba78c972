-- Penalty goals, one row per goal.
WITH g AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id) AS rn_ FROM goal_events) WHERE rn_ = 1)
SELECT event_id, competition, season, team, round, scoring_team, scorer, minute FROM g WHERE set_piece = 'penalty'
