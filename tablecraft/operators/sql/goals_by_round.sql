-- Goals per round and scorer, with the round total.
WITH g AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id) AS rn_ FROM goal_events) WHERE rn_ = 1), f AS (SELECT * FROM g WHERE scoring_team = team), p AS (SELECT competition, season, team, round, scorer, count(*) AS n FROM f GROUP BY ALL)
SELECT *, CAST(sum(n) OVER (PARTITION BY competition, season, team, round) AS BIGINT) AS round_total FROM p
