-- Sturges bins per measurement, closed on the right, empty bins included.
WITH v AS (SELECT 'fixed_acidity' AS column_name, fixed_acidity AS value FROM wine_samples WHERE fixed_acidity IS NOT NULL UNION ALL SELECT 'volatile_acidity' AS column_name, volatile_acidity AS value FROM wine_samples WHERE volatile_acidity IS NOT NULL UNION ALL SELECT 'citric_acid' AS column_name, citric_acid AS value FROM wine_samples WHERE citric_acid IS NOT NULL UNION ALL SELECT 'residual_sugar' AS column_name, residual_sugar AS value FROM wine_samples WHERE residual_sugar IS NOT NULL UNION ALL SELECT 'chlorides' AS column_name, chlorides AS value FROM wine_samples WHERE chlorides IS NOT NULL UNION ALL SELECT 'free_sulfur_dioxide' AS column_name, free_sulfur_dioxide AS value FROM wine_samples WHERE free_sulfur_dioxide IS NOT NULL UNION ALL SELECT 'total_sulfur_dioxide' AS column_name, total_sulfur_dioxide AS value FROM wine_samples WHERE total_sulfur_dioxide IS NOT NULL UNION ALL SELECT 'density' AS column_name, density AS value FROM wine_samples WHERE density IS NOT NULL UNION ALL SELECT 'ph' AS column_name, ph AS value FROM wine_samples WHERE ph IS NOT NULL UNION ALL SELECT 'sulphates' AS column_name, sulphates AS value FROM wine_samples WHERE sulphates IS NOT NULL UNION ALL SELECT 'alcohol' AS column_name, alcohol AS value FROM wine_samples WHERE alcohol IS NOT NULL ),
s AS (SELECT column_name, count(*) AS n, min(value) AS lo, max(value) AS hi,
             CASE WHEN min(value) = max(value) THEN 1 ELSE CAST(ceil(log2(count(*)) + 1) AS INTEGER) END AS k FROM v GROUP BY column_name),
w AS (SELECT *, (hi - lo) / k AS w FROM s),
b AS (SELECT w.column_name, CAST(i.i AS INTEGER) AS bin_no, w.lo + (i.i - 1) * w.w AS lower,
             CASE WHEN i.i = w.k THEN w.hi ELSE w.lo + i.i * w.w END AS upper, w.lo, w.k
      FROM w, LATERAL (SELECT unnest(range(1, w.k + 1)) AS i) i)
SELECT b.column_name, b.bin_no, b.lower, b.upper,
       (SELECT count(*) FROM v WHERE v.column_name = b.column_name AND ((v.value > b.lower AND v.value <= b.upper) OR (b.bin_no = 1 AND v.value = b.lo))) AS n
FROM b
