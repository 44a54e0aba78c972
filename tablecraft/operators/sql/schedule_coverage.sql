-- Rounds of the log that the collected schedule lacks, and rounds dated after a higher one.
WITH club AS (SELECT competition, season, team FROM goal_events UNION SELECT competition, season, team FROM draft_schedule),
missing AS (SELECT DISTINCT competition, season, team, round FROM goal_events g
            WHERE NOT EXISTS (SELECT 1 FROM draft_schedule d WHERE d.competition = g.competition AND d.season = g.season AND d.team = g.team AND d.round = g.round)),
late AS (SELECT DISTINCT competition, season, team, round FROM draft_schedule d
         WHERE EXISTS (SELECT 1 FROM draft_schedule e WHERE e.competition = d.competition AND e.season = d.season AND e.team = d.team
                       AND e.round > d.round AND e.match_date < d.match_date)),
m AS (SELECT competition, season, team, list(round ORDER BY round) AS rounds FROM missing GROUP BY ALL),
l AS (SELECT competition, season, team, list(round ORDER BY round) AS rounds FROM late GROUP BY ALL)
SELECT competition, season, team, coalesce(m.rounds, []) AS missing_rounds, coalesce(l.rounds, []) AS misdated_rounds
FROM club LEFT JOIN m USING (competition, season, team) LEFT JOIN l USING (competition, season, team)
WHERE m.rounds IS NOT NULL OR l.rounds IS NOT NULL
