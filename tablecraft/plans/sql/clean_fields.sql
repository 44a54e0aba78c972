-- Cleaned fields of every line.
WITH f AS (SELECT 'drug_lines' AS table_name, source, line_no, regexp_extract_all(',' || line, ',((?:[^,"]|"[^"]*"?)*)', 1) AS fields FROM drug_lines
           UNION ALL SELECT 'physician_lines', source, line_no, regexp_extract_all(',' || line, ',((?:[^,"]|"[^"]*"?)*)', 1) FROM physician_lines
           UNION ALL SELECT 'prescription_lines', source, line_no, regexp_extract_all(chr(9) || line, '\t((?:[^\t"]|"[^"]*"?)*)', 1) FROM prescription_lines)
SELECT table_name, source, line_no, list_transform(fields, lambda x: CASE WHEN length(regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) >= 2 AND starts_with(regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '"') AND ends_with(regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '"') THEN regexp_replace(replace(substr(regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), 2, length(regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) - 2), ',', ';'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') ELSE regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') END) AS cleaned FROM f
