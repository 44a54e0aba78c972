-- Min, interpolated quartiles, mean and max of every numeric sample column.
SELECT 'fixed_acidity' AS column_name, count(fixed_acidity) AS n, count(*) - count(fixed_acidity) AS n_null, CAST(min(fixed_acidity) AS DOUBLE) AS min, quantile_cont(fixed_acidity, 0.25) AS q1, quantile_cont(fixed_acidity, 0.5) AS median, avg(fixed_acidity) AS mean, quantile_cont(fixed_acidity, 0.75) AS q3, CAST(max(fixed_acidity) AS DOUBLE) AS max FROM wine_samples
UNION ALL
SELECT 'volatile_acidity' AS column_name, count(volatile_acidity) AS n, count(*) - count(volatile_acidity) AS n_null, CAST(min(volatile_acidity) AS DOUBLE) AS min, quantile_cont(volatile_acidity, 0.25) AS q1, quantile_cont(volatile_acidity, 0.5) AS median, avg(volatile_acidity) AS mean, quantile_cont(volatile_acidity, 0.75) AS q3, CAST(max(volatile_acidity) AS DOUBLE) AS max FROM wine_samples
UNION ALL
SELECT 'citric_acid' AS column_name, count(citric_acid) AS n, count(*) - count(citric_acid) AS n_null, CAST(min(citric_acid) AS DOUBLE) AS min, quantile_cont(citric_acid, 0.25) AS q1, quantile_cont(citric_acid, 0.5) AS median, avg(citric_acid) AS mean, quantile_cont(citric_acid, 0.75) AS q3, CAST(max(citric_acid) AS DOUBLE) AS max FROM wine_samples
UNION ALL
SELECT 'residual_sugar' AS column_name, count(residual_sugar) AS n, count(*) - count(residual_sugar) AS n_null, CAST(min(residual_sugar) AS DOUBLE) AS min, quantile_cont(residual_sugar, 0.25) AS q1, quantile_cont(residual_sugar, 0.5) AS median, avg(residual_sugar) AS mean, quantile_cont(residual_sugar, 0.75) AS q3, CAST(max(residual_sugar) AS DOUBLE) AS max FROM wine_samples
UNION ALL
SELECT 'chlorides' AS column_name, count(chlorides) AS n, count(*) - count(chlorides) AS n_null, CAST(min(chlorides) AS DOUBLE) AS min, quantile_cont(chlorides, 0.25) AS q1, quantile_cont(chlorides, 0.5) AS median, avg(chlorides) AS mean, quantile_cont(chlorides, 0.75) AS q3, CAST(max(chlorides) AS DOUBLE) AS max FROM wine_samples
UNION ALL
SELECT 'free_sulfur_dioxide' AS column_name, count(free_sulfur_dioxide) AS n, count(*) - count(free_sulfur_dioxide) AS n_null, CAST(min(free_sulfur_dioxide) AS DOUBLE) AS min, quantile_cont(free_sulfur_dioxide, 0.25) AS q1, quantile_cont(free_sulfur_dioxide, 0.5) AS median, avg(free_sulfur_dioxide) AS mean, quantile_cont(free_sulfur_dioxide, 0.75) AS q3, CAST(max(free_sulfur_dioxide) AS DOUBLE) AS max FROM wine_samples
UNION ALL
SELECT 'total_sulfur_dioxide' AS column_name, count(total_sulfur_dioxide) AS n, count(*) - count(total_sulfur_dioxide) AS n_null, CAST(min(total_sulfur_dioxide) AS DOUBLE) AS min, quantile_cont(total_sulfur_dioxide, 0.25) AS q1, quantile_cont(total_sulfur_dioxide, 0.5) AS median, avg(total_sulfur_dioxide) AS mean, quantile_cont(total_sulfur_dioxide, 0.75) AS q3, CAST(max(total_sulfur_dioxide) AS DOUBLE) AS max FROM wine_samples
UNION ALL
SELECT 'density' AS column_name, count(density) AS n, count(*) - count(density) AS n_null, CAST(min(density) AS DOUBLE) AS min, quantile_cont(density, 0.25) AS q1, quantile_cont(density, 0.5) AS median, avg(density) AS mean, quantile_cont(density, 0.75) AS q3, CAST(max(density) AS DOUBLE) AS max FROM wine_samples
UNION ALL
SELECT 'ph' AS column_name, count(ph) AS n, count(*) - count(ph) AS n_null, CAST(min(ph) AS DOUBLE) AS min, quantile_cont(ph, 0.25) AS q1, quantile_cont(ph, 0.5) AS median, avg(ph) AS mean, quantile_cont(ph, 0.75) AS q3, CAST(max(ph) AS DOUBLE) AS max FROM wine_samples
UNION ALL
SELECT 'sulphates' AS column_name, count(sulphates) AS n, count(*) - count(sulphates) AS n_null, CAST(min(sulphates) AS DOUBLE) AS min, quantile_cont(sulphates, 0.25) AS q1, quantile_cont(sulphates, 0.5) AS median, avg(sulphates) AS mean, quantile_cont(sulphates, 0.75) AS q3, CAST(max(sulphates) AS DOUBLE) AS max FROM wine_samples
UNION ALL
SELECT 'alcohol' AS column_name, count(alcohol) AS n, count(*) - count(alcohol) AS n_null, CAST(min(alcohol) AS DOUBLE) AS min, quantile_cont(alcohol, 0.25) AS q1, quantile_cont(alcohol, 0.5) AS median, avg(alcohol) AS mean, quantile_cont(alcohol, 0.75) AS q3, CAST(max(alcohol) AS DOUBLE) AS max FROM wine_samples
UNION ALL
SELECT 'quality' AS column_name, count(quality) AS n, count(*) - count(quality) AS n_null, CAST(min(quality) AS DOUBLE) AS min, quantile_cont(quality, 0.25) AS q1, quantile_cont(quality, 0.5) AS median, avg(quality) AS mean, quantile_cont(quality, 0.75) AS q3, CAST(max(quality) AS DOUBLE) AS max FROM wine_samples
