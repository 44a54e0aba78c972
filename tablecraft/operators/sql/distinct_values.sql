-- Distinct opponents per club-season.
SELECT DISTINCT competition, season, team, opponent FROM goal_events
