-- Goals in added time (added minute, trimmed, digits and not zero).
WITH g AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id) AS rn_ FROM goal_events) WHERE rn_ = 1)
SELECT event_id, competition, season, team, round, scoring_team, scorer, minute,
       CAST(trim(added_minute) AS INTEGER) AS added
FROM g WHERE regexp_full_match(trim(added_minute), '[0-9]+') AND TRY_CAST(trim(added_minute) AS INTEGER) <> 0
