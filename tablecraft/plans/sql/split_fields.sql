-- Fields of every line under the toggling-quote rule.
WITH f AS (SELECT 'drug_lines' AS table_name, source, line_no, regexp_extract_all(',' || line, ',((?:[^,"]|"[^"]*"?)*)', 1) AS fields FROM drug_lines
           UNION ALL SELECT 'physician_lines', source, line_no, regexp_extract_all(',' || line, ',((?:[^,"]|"[^"]*"?)*)', 1) FROM physician_lines
           UNION ALL SELECT 'prescription_lines', source, line_no, regexp_extract_all(chr(9) || line, '\t((?:[^\t"]|"[^"]*"?)*)', 1) FROM prescription_lines)
SELECT table_name, source, line_no, CAST(len(fields) AS INTEGER) AS field_count, fields FROM f
