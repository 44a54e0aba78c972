-- Lengths of cleaned prescription key fields on lines of exactly 21 fields.
WITH f AS (SELECT regexp_extract_all(chr(9) || line, '\t((?:[^\t"]|"[^"]*"?)*)', 1) AS f FROM prescription_lines WHERE line_no <> 1),
c AS (SELECT list_transform(f, lambda x: CASE WHEN length(regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) >= 2 AND starts_with(regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '"') AND ends_with(regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '"') THEN regexp_replace(replace(substr(regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), 2, length(regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) - 2), ',', ';'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') ELSE regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') END) AS c FROM f WHERE len(f) = 21),
l AS (SELECT 'npi' AS field_name, length(c[1]) AS length FROM c
      UNION ALL SELECT 'first_name', length(c[3]) FROM c UNION ALL SELECT 'drug_name', length(c[8]) FROM c
      UNION ALL SELECT 'generic_name', length(c[9]) FROM c UNION ALL SELECT 'bene_count', length(c[10]) FROM c)
SELECT field_name, CAST(length AS INTEGER) AS length, count(*) AS n FROM l GROUP BY ALL
