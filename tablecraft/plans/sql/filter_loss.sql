-- Share of accepted prescriptions removed as institutions.
WITH d_f AS (SELECT source, line_no, line, regexp_extract_all(',' || line, ',((?:[^,"]|"[^"]*"?)*)', 1) AS f FROM drug_lines),
d_v AS (SELECT *, len(f) = 19 AND regexp_full_match(line, '.+[A-Za-z].+,.+[A-Za-z].+,.*(,[ ]*(Y|N)[ ]*){4}') AS valid FROM d_f),
d_c AS (SELECT source, line_no, list_transform(f, lambda x: CASE WHEN length(regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) >= 2 AND starts_with(regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '"') AND ends_with(regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '"') THEN regexp_replace(replace(substr(regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), 2, length(regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) - 2), ',', ';'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') ELSE regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') END) AS c FROM d_v WHERE valid),
drugs AS (SELECT c[1] AS n, c[2] AS g FROM d_c GROUP BY 1, 2 HAVING count(*) = 1),
p_f AS (SELECT source, line_no, line, regexp_extract_all(',' || line, ',((?:[^,"]|"[^"]*"?)*)', 1) AS f FROM physician_lines),
p_v AS (SELECT *, len(f) = 43 AND regexp_full_match(line, '[0-9]{10},.+') AS valid FROM p_f),
p_c AS (SELECT source, line_no, list_transform(f, lambda x: CASE WHEN length(regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) >= 2 AND starts_with(regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '"') AND ends_with(regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '"') THEN regexp_replace(replace(substr(regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), 2, length(regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) - 2), ',', ';'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') ELSE regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') END) AS c FROM p_v WHERE valid),
phys AS (SELECT DISTINCT CAST(c[1] AS BIGINT) AS npi FROM p_c),
r_f AS (SELECT source, line_no, line, regexp_extract_all(chr(9) || line, '\t((?:[^\t"]|"[^"]*"?)*)', 1) AS f FROM prescription_lines),
r_v AS (SELECT *, len(f) = 21 AND regexp_full_match(line, '[0-9]{10}\t.+') AS valid FROM r_f),
r_c AS (SELECT source, line_no, list_transform(f, lambda x: CASE WHEN length(regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) >= 2 AND starts_with(regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '"') AND ends_with(regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '"') THEN regexp_replace(replace(substr(regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), 2, length(regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) - 2), ',', ';'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') ELSE regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') END) AS c FROM r_v WHERE valid),
rx AS (SELECT c[1] AS npi_text, c[8] AS n, c[9] AS g, any_value(c[3]) AS first_name FROM r_c GROUP BY 1, 2, 3 HAVING count(*) = 1),
indiv AS (SELECT * FROM rx WHERE first_name IS NOT NULL AND length(first_name) > 0)
SELECT count(*) AS rows_before, count(*) FILTER (WHERE length(first_name) > 0) AS rows_after,
       CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * (count(*) - count(*) FILTER (WHERE length(first_name) > 0)) / count(*) END AS removed_pct
FROM rx
