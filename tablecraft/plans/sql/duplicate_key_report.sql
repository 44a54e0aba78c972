-- Keys found on two or more valid lines of one drug or prescription file.
WITH v AS (
  SELECT 'drug_lines' AS table_name, source, line_no, line, regexp_extract_all(',' || line, ',((?:[^,"]|"[^"]*"?)*)', 1) AS f,
         len(regexp_extract_all(',' || line, ',((?:[^,"]|"[^"]*"?)*)', 1)) = 19 AND regexp_full_match(line, '.+[A-Za-z].+,.+[A-Za-z].+,.*(,[ ]*(Y|N)[ ]*){4}') AS valid FROM drug_lines
  UNION ALL SELECT 'physician_lines', source, line_no, line, regexp_extract_all(',' || line, ',((?:[^,"]|"[^"]*"?)*)', 1), len(regexp_extract_all(',' || line, ',((?:[^,"]|"[^"]*"?)*)', 1)) = 43 AND regexp_full_match(line, '[0-9]{10},.+') FROM physician_lines
  UNION ALL SELECT 'prescription_lines', source, line_no, line, regexp_extract_all(chr(9) || line, '\t((?:[^\t"]|"[^"]*"?)*)', 1), len(regexp_extract_all(chr(9) || line, '\t((?:[^\t"]|"[^"]*"?)*)', 1)) = 21 AND regexp_full_match(line, '[0-9]{10}\t.+') FROM prescription_lines),
c AS (SELECT table_name, source, line_no, list_transform(f, lambda x: CASE WHEN length(regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) >= 2 AND starts_with(regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '"') AND ends_with(regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '"') THEN regexp_replace(replace(substr(regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), 2, length(regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) - 2), ',', ';'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') ELSE regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') END) AS c FROM v WHERE valid AND table_name <> 'physician_lines'),
k AS (SELECT table_name, source, line_no, CASE WHEN table_name = 'drug_lines' THEN c[1] || ',' || c[2] ELSE c[1] || ',' || c[8] || ',' || c[9] END AS key_label FROM c),
g AS (SELECT table_name, source, key_label, count(*) AS times, string_agg(CAST(line_no AS VARCHAR), '-' ORDER BY line_no) AS line_nos
      FROM k GROUP BY ALL HAVING count(*) >= 2)
SELECT table_name, source, key_label, times, line_nos,
       'Repeated key [' || key_label || '] times [' || CAST(times AS VARCHAR) || '] in lines [' || line_nos || ']' AS message FROM g
