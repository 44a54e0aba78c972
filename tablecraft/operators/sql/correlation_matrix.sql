-- Pearson correlation of every ordered pair of measurements.
SELECT 'fixed_acidity' AS feature_a, 'fixed_acidity' AS feature_b, CASE WHEN (CASE WHEN count(*) FILTER (WHERE fixed_acidity IS NOT NULL AND fixed_acidity IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN fixed_acidity IS NOT NULL THEN fixed_acidity END) * stddev_samp(CASE WHEN fixed_acidity IS NOT NULL THEN fixed_acidity END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(fixed_acidity, fixed_acidity) / (stddev_samp(CASE WHEN fixed_acidity IS NOT NULL THEN fixed_acidity END) * stddev_samp(CASE WHEN fixed_acidity IS NOT NULL THEN fixed_acidity END)))) END) IS NOT NULL THEN 1.0 END AS r, count(*) FILTER (WHERE fixed_acidity IS NOT NULL AND fixed_acidity IS NOT NULL) AS n_pairs FROM wine_samples
UNION ALL
SELECT 'fixed_acidity' AS feature_a, 'volatile_acidity' AS feature_b, CASE WHEN count(*) FILTER (WHERE fixed_acidity IS NOT NULL AND volatile_acidity IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN volatile_acidity IS NOT NULL THEN fixed_acidity END) * stddev_samp(CASE WHEN fixed_acidity IS NOT NULL THEN volatile_acidity END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(fixed_acidity, volatile_acidity) / (stddev_samp(CASE WHEN volatile_acidity IS NOT NULL THEN fixed_acidity END) * stddev_samp(CASE WHEN fixed_acidity IS NOT NULL THEN volatile_acidity END)))) END AS r, count(*) FILTER (WHERE fixed_acidity IS NOT NULL AND volatile_acidity IS NOT NULL) AS n_pairs FROM wine_samples
UNION ALL
SELECT 'fixed_acidity' AS feature_a, 'citric_acid' AS feature_b, CASE WHEN count(*) FILTER (WHERE fixed_acidity IS NOT NULL AND citric_acid IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN citric_acid IS NOT NULL THEN fixed_acidity END) * stddev_samp(CASE WHEN fixed_acidity IS NOT NULL THEN citric_acid END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(fixed_acidity, citric_acid) / (stddev_samp(CASE WHEN citric_acid IS NOT NULL THEN fixed_acidity END) * stddev_samp(CASE WHEN fixed_acidity IS NOT NULL THEN citric_acid END)))) END AS r, count(*) FILTER (WHERE fixed_acidity IS NOT NULL AND citric_acid IS NOT NULL) AS n_pairs FROM wine_samples
UNION ALL
SELECT 'fixed_acidity' AS feature_a, 'residual_sugar' AS feature_b, CASE WHEN count(*) FILTER (WHERE fixed_acidity IS NOT NULL AND residual_sugar IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN residual_sugar IS NOT NULL THEN fixed_acidity END) * stddev_samp(CASE WHEN fixed_acidity IS NOT NULL THEN residual_sugar END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(fixed_acidity, residual_sugar) / (stddev_samp(CASE WHEN residual_sugar IS NOT NULL THEN fixed_acidity END) * stddev_samp(CASE WHEN fixed_acidity IS NOT NULL THEN residual_sugar END)))) END AS r, count(*) FILTER (WHERE fixed_acidity IS NOT NULL AND residual_sugar IS NOT NULL) AS n_pairs FROM wine_samples
UNION ALL
SELECT 'fixed_acidity' AS feature_a, 'chlorides' AS feature_b, CASE WHEN count(*) FILTER (WHERE fixed_acidity IS NOT NULL AND chlorides IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN chlorides IS NOT NULL THEN fixed_acidity END) * stddev_samp(CASE WHEN fixed_acidity IS NOT NULL THEN chlorides END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(fixed_acidity, chlorides) / (stddev_samp(CASE WHEN chlorides IS NOT NULL THEN fixed_acidity END) * stddev_samp(CASE WHEN fixed_acidity IS NOT NULL THEN chlorides END)))) END AS r, count(*) FILTER (WHERE fixed_acidity IS NOT NULL AND chlorides IS NOT NULL) AS n_pairs FROM wine_samples
UNION ALL
SELECT 'fixed_acidity' AS feature_a, 'free_sulfur_dioxide' AS feature_b, CASE WHEN count(*) FILTER (WHERE fixed_acidity IS NOT NULL AND free_sulfur_dioxide IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN free_sulfur_dioxide IS NOT NULL THEN fixed_acidity END) * stddev_samp(CASE WHEN fixed_acidity IS NOT NULL THEN free_sulfur_dioxide END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(fixed_acidity, free_sulfur_dioxide) / (stddev_samp(CASE WHEN free_sulfur_dioxide IS NOT NULL THEN fixed_acidity END) * stddev_samp(CASE WHEN fixed_acidity IS NOT NULL THEN free_sulfur_dioxide END)))) END AS r, count(*) FILTER (WHERE fixed_acidity IS NOT NULL AND free_sulfur_dioxide IS NOT NULL) AS n_pairs FROM wine_samples
UNION ALL
SELECT 'fixed_acidity' AS feature_a, 'total_sulfur_dioxide' AS feature_b, CASE WHEN count(*) FILTER (WHERE fixed_acidity IS NOT NULL AND total_sulfur_dioxide IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN total_sulfur_dioxide IS NOT NULL THEN fixed_acidity END) * stddev_samp(CASE WHEN fixed_acidity IS NOT NULL THEN total_sulfur_dioxide END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(fixed_acidity, total_sulfur_dioxide) / (stddev_samp(CASE WHEN total_sulfur_dioxide IS NOT NULL THEN fixed_acidity END) * stddev_samp(CASE WHEN fixed_acidity IS NOT NULL THEN total_sulfur_dioxide END)))) END AS r, count(*) FILTER (WHERE fixed_acidity IS NOT NULL AND total_sulfur_dioxide IS NOT NULL) AS n_pairs FROM wine_samples
UNION ALL
SELECT 'fixed_acidity' AS feature_a, 'density' AS feature_b, CASE WHEN count(*) FILTER (WHERE fixed_acidity IS NOT NULL AND density IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN density IS NOT NULL THEN fixed_acidity END) * stddev_samp(CASE WHEN fixed_acidity IS NOT NULL THEN density END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(fixed_acidity, density) / (stddev_samp(CASE WHEN density IS NOT NULL THEN fixed_acidity END) * stddev_samp(CASE WHEN fixed_acidity IS NOT NULL THEN density END)))) END AS r, count(*) FILTER (WHERE fixed_acidity IS NOT NULL AND density IS NOT NULL) AS n_pairs FROM wine_samples
UNION ALL
SELECT 'fixed_acidity' AS feature_a, 'ph' AS feature_b, CASE WHEN count(*) FILTER (WHERE fixed_acidity IS NOT NULL AND ph IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN ph IS NOT NULL THEN fixed_acidity END) * stddev_samp(CASE WHEN fixed_acidity IS NOT NULL THEN ph END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(fixed_acidity, ph) / (stddev_samp(CASE WHEN ph IS NOT NULL THEN fixed_acidity END) * stddev_samp(CASE WHEN fixed_acidity IS NOT NULL THEN ph END)))) END AS r, count(*) FILTER (WHERE fixed_acidity IS NOT NULL AND ph IS NOT NULL) AS n_pairs FROM wine_samples
UNION ALL
SELECT 'fixed_acidity' AS feature_a, 'sulphates' AS feature_b, CASE WHEN count(*) FILTER (WHERE fixed_acidity IS NOT NULL AND sulphates IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN sulphates IS NOT NULL THEN fixed_acidity END) * stddev_samp(CASE WHEN fixed_acidity IS NOT NULL THEN sulphates END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(fixed_acidity, sulphates) / (stddev_samp(CASE WHEN sulphates IS NOT NULL THEN fixed_acidity END) * stddev_samp(CASE WHEN fixed_acidity IS NOT NULL THEN sulphates END)))) END AS r, count(*) FILTER (WHERE fixed_acidity IS NOT NULL AND sulphates IS NOT NULL) AS n_pairs FROM wine_samples
UNION ALL
SELECT 'fixed_acidity' AS feature_a, 'alcohol' AS feature_b, CASE WHEN count(*) FILTER (WHERE fixed_acidity IS NOT NULL AND alcohol IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN alcohol IS NOT NULL THEN fixed_acidity END) * stddev_samp(CASE WHEN fixed_acidity IS NOT NULL THEN alcohol END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(fixed_acidity, alcohol) / (stddev_samp(CASE WHEN alcohol IS NOT NULL THEN fixed_acidity END) * stddev_samp(CASE WHEN fixed_acidity IS NOT NULL THEN alcohol END)))) END AS r, count(*) FILTER (WHERE fixed_acidity IS NOT NULL AND alcohol IS NOT NULL) AS n_pairs FROM wine_samples
UNION ALL
SELECT 'volatile_acidity' AS feature_a, 'fixed_acidity' AS feature_b, CASE WHEN count(*) FILTER (WHERE volatile_acidity IS NOT NULL AND fixed_acidity IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN fixed_acidity IS NOT NULL THEN volatile_acidity END) * stddev_samp(CASE WHEN volatile_acidity IS NOT NULL THEN fixed_acidity END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(volatile_acidity, fixed_acidity) / (stddev_samp(CASE WHEN fixed_acidity IS NOT NULL THEN volatile_acidity END) * stddev_samp(CASE WHEN volatile_acidity IS NOT NULL THEN fixed_acidity END)))) END AS r, count(*) FILTER (WHERE volatile_acidity IS NOT NULL AND fixed_acidity IS NOT NULL) AS n_pairs FROM wine_samples
UNION ALL
SELECT 'volatile_acidity' AS feature_a, 'volatile_acidity' AS feature_b, CASE WHEN (CASE WHEN count(*) FILTER (WHERE volatile_acidity IS NOT NULL AND volatile_acidity IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN volatile_acidity IS NOT NULL THEN volatile_acidity END) * stddev_samp(CASE WHEN volatile_acidity IS NOT NULL THEN volatile_acidity END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(volatile_acidity, volatile_acidity) / (stddev_samp(CASE WHEN volatile_acidity IS NOT NULL THEN volatile_acidity END) * stddev_samp(CASE WHEN volatile_acidity IS NOT NULL THEN volatile_acidity END)))) END) IS NOT NULL THEN 1.0 END AS r, count(*) FILTER (WHERE volatile_acidity IS NOT NULL AND volatile_acidity IS NOT NULL) AS n_pairs FROM wine_samples
UNION ALL
SELECT 'volatile_acidity' AS feature_a, 'citric_acid' AS feature_b, CASE WHEN count(*) FILTER (WHERE volatile_acidity IS NOT NULL AND citric_acid IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN citric_acid IS NOT NULL THEN volatile_acidity END) * stddev_samp(CASE WHEN volatile_acidity IS NOT NULL THEN citric_acid END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(volatile_acidity, citric_acid) / (stddev_samp(CASE WHEN citric_acid IS NOT NULL THEN volatile_acidity END) * stddev_samp(CASE WHEN volatile_acidity IS NOT NULL THEN citric_acid END)))) END AS r, count(*) FILTER (WHERE volatile_acidity IS NOT NULL AND citric_acid IS NOT NULL) AS n_pairs FROM wine_samples
UNION ALL
SELECT 'volatile_acidity' AS feature_a, 'residual_sugar' AS feature_b, CASE WHEN count(*) FILTER (WHERE volatile_acidity IS NOT NULL AND residual_sugar IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN residual_sugar IS NOT NULL THEN volatile_acidity END) * stddev_samp(CASE WHEN volatile_acidity IS NOT NULL THEN residual_sugar END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(volatile_acidity, residual_sugar) / (stddev_samp(CASE WHEN residual_sugar IS NOT NULL THEN volatile_acidity END) * stddev_samp(CASE WHEN volatile_acidity IS NOT NULL THEN residual_sugar END)))) END AS r, count(*) FILTER (WHERE volatile_acidity IS NOT NULL AND residual_sugar IS NOT NULL) AS n_pairs FROM wine_samples
UNION ALL
SELECT 'volatile_acidity' AS feature_a, 'chlorides' AS feature_b, CASE WHEN count(*) FILTER (WHERE volatile_acidity IS NOT NULL AND chlorides IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN chlorides IS NOT NULL THEN volatile_acidity END) * stddev_samp(CASE WHEN volatile_acidity IS NOT NULL THEN chlorides END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(volatile_acidity, chlorides) / (stddev_samp(CASE WHEN chlorides IS NOT NULL THEN volatile_acidity END) * stddev_samp(CASE WHEN volatile_acidity IS NOT NULL THEN chlorides END)))) END AS r, count(*) FILTER (WHERE volatile_acidity IS NOT NULL AND chlorides IS NOT NULL) AS n_pairs FROM wine_samples
UNION ALL
SELECT 'volatile_acidity' AS feature_a, 'free_sulfur_dioxide' AS feature_b, CASE WHEN count(*) FILTER (WHERE volatile_acidity IS NOT NULL AND free_sulfur_dioxide IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN free_sulfur_dioxide IS NOT NULL THEN volatile_acidity END) * stddev_samp(CASE WHEN volatile_acidity IS NOT NULL THEN free_sulfur_dioxide END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(volatile_acidity, free_sulfur_dioxide) / (stddev_samp(CASE WHEN free_sulfur_dioxide IS NOT NULL THEN volatile_acidity END) * stddev_samp(CASE WHEN volatile_acidity IS NOT NULL THEN free_sulfur_dioxide END)))) END AS r, count(*) FILTER (WHERE volatile_acidity IS NOT NULL AND free_sulfur_dioxide IS NOT NULL) AS n_pairs FROM wine_samples
UNION ALL
SELECT 'volatile_acidity' AS feature_a, 'total_sulfur_dioxide' AS feature_b, CASE WHEN count(*) FILTER (WHERE volatile_acidity IS NOT NULL AND total_sulfur_dioxide IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN total_sulfur_dioxide IS NOT NULL THEN volatile_acidity END) * stddev_samp(CASE WHEN volatile_acidity IS NOT NULL THEN total_sulfur_dioxide END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(volatile_acidity, total_sulfur_dioxide) / (stddev_samp(CASE WHEN total_sulfur_dioxide IS NOT NULL THEN volatile_acidity END) * stddev_samp(CASE WHEN volatile_acidity IS NOT NULL THEN total_sulfur_dioxide END)))) END AS r, count(*) FILTER (WHERE volatile_acidity IS NOT NULL AND total_sulfur_dioxide IS NOT NULL) AS n_pairs FROM wine_samples
UNION ALL
SELECT 'volatile_acidity' AS feature_a, 'density' AS feature_b, CASE WHEN count(*) FILTER (WHERE volatile_acidity IS NOT NULL AND density IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN density IS NOT NULL THEN volatile_acidity END) * stddev_samp(CASE WHEN volatile_acidity IS NOT NULL THEN density END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(volatile_acidity, density) / (stddev_samp(CASE WHEN density IS NOT NULL THEN volatile_acidity END) * stddev_samp(CASE WHEN volatile_acidity IS NOT NULL THEN density END)))) END AS r, count(*) FILTER (WHERE volatile_acidity IS NOT NULL AND density IS NOT NULL) AS n_pairs FROM wine_samples
UNION ALL
SELECT 'volatile_acidity' AS feature_a, 'ph' AS feature_b, CASE WHEN count(*) FILTER (WHERE volatile_acidity IS NOT NULL AND ph IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN ph IS NOT NULL THEN volatile_acidity END) * stddev_samp(CASE WHEN volatile_acidity IS NOT NULL THEN ph END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(volatile_acidity, ph) / (stddev_samp(CASE WHEN ph IS NOT NULL THEN volatile_acidity END) * stddev_samp(CASE WHEN volatile_acidity IS NOT NULL THEN ph END)))) END AS r, count(*) FILTER (WHERE volatile_acidity IS NOT NULL AND ph IS NOT NULL) AS n_pairs FROM wine_samples
UNION ALL
SELECT 'volatile_acidity' AS feature_a, 'sulphates' AS feature_b, CASE WHEN count(*) FILTER (WHERE volatile_acidity IS NOT NULL AND sulphates IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN sulphates IS NOT NULL THEN volatile_acidity END) * stddev_samp(CASE WHEN volatile_acidity IS NOT NULL THEN sulphates END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(volatile_acidity, sulphates) / (stddev_samp(CASE WHEN sulphates IS NOT NULL THEN volatile_acidity END) * stddev_samp(CASE WHEN volatile_acidity IS NOT NULL THEN sulphates END)))) END AS r, count(*) FILTER (WHERE volatile_acidity IS NOT NULL AND sulphates IS NOT NULL) AS n_pairs FROM wine_samples
UNION ALL
SELECT 'volatile_acidity' AS feature_a, 'alcohol' AS feature_b, CASE WHEN count(*) FILTER (WHERE volatile_acidity IS NOT NULL AND alcohol IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN alcohol IS NOT NULL THEN volatile_acidity END) * stddev_samp(CASE WHEN volatile_acidity IS NOT NULL THEN alcohol END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(volatile_acidity, alcohol) / (stddev_samp(CASE WHEN alcohol IS NOT NULL THEN volatile_acidity END) * stddev_samp(CASE WHEN volatile_acidity IS NOT NULL THEN alcohol END)))) END AS r, count(*) FILTER (WHERE volatile_acidity IS NOT NULL AND alcohol IS NOT NULL) AS n_pairs FROM wine_samples
UNION ALL
SELECT 'citric_acid' AS feature_a, 'fixed_acidity' AS feature_b, CASE WHEN count(*) FILTER (WHERE citric_acid IS NOT NULL AND fixed_acidity IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN fixed_acidity IS NOT NULL THEN citric_acid END) * stddev_samp(CASE WHEN citric_acid IS NOT NULL THEN fixed_acidity END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(citric_acid, fixed_acidity) / (stddev_samp(CASE WHEN fixed_acidity IS NOT NULL THEN citric_acid END) * stddev_samp(CASE WHEN citric_acid IS NOT NULL THEN fixed_acidity END)))) END AS r, count(*) FILTER (WHERE citric_acid IS NOT NULL AND fixed_acidity IS NOT NULL) AS n_pairs FROM wine_samples
UNION ALL
SELECT 'citric_acid' AS feature_a, 'volatile_acidity' AS feature_b, CASE WHEN count(*) FILTER (WHERE citric_acid IS NOT NULL AND volatile_acidity IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN volatile_acidity IS NOT NULL THEN citric_acid END) * stddev_samp(CASE WHEN citric_acid IS NOT NULL THEN volatile_acidity END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(citric_acid, volatile_acidity) / (stddev_samp(CASE WHEN volatile_acidity IS NOT NULL THEN citric_acid END) * stddev_samp(CASE WHEN citric_acid IS NOT NULL THEN volatile_acidity END)))) END AS r, count(*) FILTER (WHERE citric_acid IS NOT NULL AND volatile_acidity IS NOT NULL) AS n_pairs FROM wine_samples
UNION ALL
SELECT 'citric_acid' AS feature_a, 'citric_acid' AS feature_b, CASE WHEN (CASE WHEN count(*) FILTER (WHERE citric_acid IS NOT NULL AND citric_acid IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN citric_acid IS NOT NULL THEN citric_acid END) * stddev_samp(CASE WHEN citric_acid IS NOT NULL THEN citric_acid END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(citric_acid, citric_acid) / (stddev_samp(CASE WHEN citric_acid IS NOT NULL THEN citric_acid END) * stddev_samp(CASE WHEN citric_acid IS NOT NULL THEN citric_acid END)))) END) IS NOT NULL THEN 1.0 END AS r, count(*) FILTER (WHERE citric_acid IS NOT NULL AND citric_acid IS NOT NULL) AS n_pairs FROM wine_samples
UNION ALL
SELECT 'citric_acid' AS feature_a, 'residual_sugar' AS feature_b, CASE WHEN count(*) FILTER (WHERE citric_acid IS NOT NULL AND residual_sugar IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN residual_sugar IS NOT NULL THEN citric_acid END) * stddev_samp(CASE WHEN citric_acid IS NOT NULL THEN residual_sugar END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(citric_acid, residual_sugar) / (stddev_samp(CASE WHEN residual_sugar IS NOT NULL THEN citric_acid END) * stddev_samp(CASE WHEN citric_acid IS NOT NULL THEN residual_sugar END)))) END AS r, count(*) FILTER (WHERE citric_acid IS NOT NULL AND residual_sugar IS NOT NULL) AS n_pairs FROM wine_samples
UNION ALL
SELECT 'citric_acid' AS feature_a, 'chlorides' AS feature_b, CASE WHEN count(*) FILTER (WHERE citric_acid IS NOT NULL AND chlorides IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN chlorides IS NOT NULL THEN citric_acid END) * stddev_samp(CASE WHEN citric_acid IS NOT NULL THEN chlorides END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(citric_acid, chlorides) / (stddev_samp(CASE WHEN chlorides IS NOT NULL THEN citric_acid END) * stddev_samp(CASE WHEN citric_acid IS NOT NULL THEN chlorides END)))) END AS r, count(*) FILTER (WHERE citric_acid IS NOT NULL AND chlorides IS NOT NULL) AS n_pairs FROM wine_samples
UNION ALL
SELECT 'citric_acid' AS feature_a, 'free_sulfur_dioxide' AS feature_b, CASE WHEN count(*) FILTER (WHERE citric_acid IS NOT NULL AND free_sulfur_dioxide IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN free_sulfur_dioxide IS NOT NULL THEN citric_acid END) * stddev_samp(CASE WHEN citric_acid IS NOT NULL THEN free_sulfur_dioxide END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(citric_acid, free_sulfur_dioxide) / (stddev_samp(CASE WHEN free_sulfur_dioxide IS NOT NULL THEN citric_acid END) * stddev_samp(CASE WHEN citric_acid IS NOT NULL THEN free_sulfur_dioxide END)))) END AS r, count(*) FILTER (WHERE citric_acid IS NOT NULL AND free_sulfur_dioxide IS NOT NULL) AS n_pairs FROM wine_samples
UNION ALL
SELECT 'citric_acid' AS feature_a, 'total_sulfur_dioxide' AS feature_b, CASE WHEN count(*) FILTER (WHERE citric_acid IS NOT NULL AND total_sulfur_dioxide IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN total_sulfur_dioxide IS NOT NULL THEN citric_acid END) * stddev_samp(CASE WHEN citric_acid IS NOT NULL THEN total_sulfur_dioxide END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(citric_acid, total_sulfur_dioxide) / (stddev_samp(CASE WHEN total_sulfur_dioxide IS NOT NULL THEN citric_acid END) * stddev_samp(CASE WHEN citric_acid IS NOT NULL THEN total_sulfur_dioxide END)))) END AS r, count(*) FILTER (WHERE citric_acid IS NOT NULL AND total_sulfur_dioxide IS NOT NULL) AS n_pairs FROM wine_samples
UNION ALL
SELECT 'citric_acid' AS feature_a, 'density' AS feature_b, CASE WHEN count(*) FILTER (WHERE citric_acid IS NOT NULL AND density IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN density IS NOT NULL THEN citric_acid END) * stddev_samp(CASE WHEN citric_acid IS NOT NULL THEN density END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(citric_acid, density) / (stddev_samp(CASE WHEN density IS NOT NULL THEN citric_acid END) * stddev_samp(CASE WHEN citric_acid IS NOT NULL THEN density END)))) END AS r, count(*) FILTER (WHERE citric_acid IS NOT NULL AND density IS NOT NULL) AS n_pairs FROM wine_samples
UNION ALL
SELECT 'citric_acid' AS feature_a, 'ph' AS feature_b, CASE WHEN count(*) FILTER (WHERE citric_acid IS NOT NULL AND ph IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN ph IS NOT NULL THEN citric_acid END) * stddev_samp(CASE WHEN citric_acid IS NOT NULL THEN ph END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(citric_acid, ph) / (stddev_samp(CASE WHEN ph IS NOT NULL THEN citric_acid END) * stddev_samp(CASE WHEN citric_acid IS NOT NULL THEN ph END)))) END AS r, count(*) FILTER (WHERE citric_acid IS NOT NULL AND ph IS NOT NULL) AS n_pairs FROM wine_samples
UNION ALL
SELECT 'citric_acid' AS feature_a, 'sulphates' AS feature_b, CASE WHEN count(*) FILTER (WHERE citric_acid IS NOT NULL AND sulphates IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN sulphates IS NOT NULL THEN citric_acid END) * stddev_samp(CASE WHEN citric_acid IS NOT NULL THEN sulphates END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(citric_acid, sulphates) / (stddev_samp(CASE WHEN sulphates IS NOT NULL THEN citric_acid END) * stddev_samp(CASE WHEN citric_acid IS NOT NULL THEN sulphates END)))) END AS r, count(*) FILTER (WHERE citric_acid IS NOT NULL AND sulphates IS NOT NULL) AS n_pairs FROM wine_samples
UNION ALL
SELECT 'citric_acid' AS feature_a, 'alcohol' AS feature_b, CASE WHEN count(*) FILTER (WHERE citric_acid IS NOT NULL AND alcohol IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN alcohol IS NOT NULL THEN citric_acid END) * stddev_samp(CASE WHEN citric_acid IS NOT NULL THEN alcohol END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(citric_acid, alcohol) / (stddev_samp(CASE WHEN alcohol IS NOT NULL THEN citric_acid END) * stddev_samp(CASE WHEN citric_acid IS NOT NULL THEN alcohol END)))) END AS r, count(*) FILTER (WHERE citric_acid IS NOT NULL AND alcohol IS NOT NULL) AS n_pairs FROM wine_samples
UNION ALL
SELECT 'residual_sugar' AS feature_a, 'fixed_acidity' AS feature_b, CASE WHEN count(*) FILTER (WHERE residual_sugar IS NOT NULL AND fixed_acidity IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN fixed_acidity IS NOT NULL THEN residual_sugar END) * stddev_samp(CASE WHEN residual_sugar IS NOT NULL THEN fixed_acidity END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(residual_sugar, fixed_acidity) / (stddev_samp(CASE WHEN fixed_acidity IS NOT NULL THEN residual_sugar END) * stddev_samp(CASE WHEN residual_sugar IS NOT NULL THEN fixed_acidity END)))) END AS r, count(*) FILTER (WHERE residual_sugar IS NOT NULL AND fixed_acidity IS NOT NULL) AS n_pairs FROM wine_samples
UNION ALL
SELECT 'residual_sugar' AS feature_a, 'volatile_acidity' AS feature_b, CASE WHEN count(*) FILTER (WHERE residual_sugar IS NOT NULL AND volatile_acidity IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN volatile_acidity IS NOT NULL THEN residual_sugar END) * stddev_samp(CASE WHEN residual_sugar IS NOT NULL THEN volatile_acidity END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(residual_sugar, volatile_acidity) / (stddev_samp(CASE WHEN volatile_acidity IS NOT NULL THEN residual_sugar END) * stddev_samp(CASE WHEN residual_sugar IS NOT NULL THEN volatile_acidity END)))) END AS r, count(*) FILTER (WHERE residual_sugar IS NOT NULL AND volatile_acidity IS NOT NULL) AS n_pairs FROM wine_samples
UNION ALL
SELECT 'residual_sugar' AS feature_a, 'citric_acid' AS feature_b, CASE WHEN count(*) FILTER (WHERE residual_sugar IS NOT NULL AND citric_acid IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN citric_acid IS NOT NULL THEN residual_sugar END) * stddev_samp(CASE WHEN residual_sugar IS NOT NULL THEN citric_acid END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(residual_sugar, citric_acid) / (stddev_samp(CASE WHEN citric_acid IS NOT NULL THEN residual_sugar END) * stddev_samp(CASE WHEN residual_sugar IS NOT NULL THEN citric_acid END)))) END AS r, count(*) FILTER (WHERE residual_sugar IS NOT NULL AND citric_acid IS NOT NULL) AS n_pairs FROM wine_samples
UNION ALL
SELECT 'residual_sugar' AS feature_a, 'residual_sugar' AS feature_b, CASE WHEN (CASE WHEN count(*) FILTER (WHERE residual_sugar IS NOT NULL AND residual_sugar IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN residual_sugar IS NOT NULL THEN residual_sugar END) * stddev_samp(CASE WHEN residual_sugar IS NOT NULL THEN residual_sugar END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(residual_sugar, residual_sugar) / (stddev_samp(CASE WHEN residual_sugar IS NOT NULL THEN residual_sugar END) * stddev_samp(CASE WHEN residual_sugar IS NOT NULL THEN residual_sugar END)))) END) IS NOT NULL THEN 1.0 END AS r, count(*) FILTER (WHERE residual_sugar IS NOT NULL AND residual_sugar IS NOT NULL) AS n_pairs FROM wine_samples
UNION ALL
SELECT 'residual_sugar' AS feature_a, 'chlorides' AS feature_b, CASE WHEN count(*) FILTER (WHERE residual_sugar IS NOT NULL AND chlorides IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN chlorides IS NOT NULL THEN residual_sugar END) * stddev_samp(CASE WHEN residual_sugar IS NOT NULL THEN chlorides END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(residual_sugar, chlorides) / (stddev_samp(CASE WHEN chlorides IS NOT NULL THEN residual_sugar END) * stddev_samp(CASE WHEN residual_sugar IS NOT NULL THEN chlorides END)))) END AS r, count(*) FILTER (WHERE residual_sugar IS NOT NULL AND chlorides IS NOT NULL) AS n_pairs FROM wine_samples
UNION ALL
SELECT 'residual_sugar' AS feature_a, 'free_sulfur_dioxide' AS feature_b, CASE WHEN count(*) FILTER (WHERE residual_sugar IS NOT NULL AND free_sulfur_dioxide IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN free_sulfur_dioxide IS NOT NULL THEN residual_sugar END) * stddev_samp(CASE WHEN residual_sugar IS NOT NULL THEN free_sulfur_dioxide END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(residual_sugar, free_sulfur_dioxide) / (stddev_samp(CASE WHEN free_sulfur_dioxide IS NOT NULL THEN residual_sugar END) * stddev_samp(CASE WHEN residual_sugar IS NOT NULL THEN free_sulfur_dioxide END)))) END AS r, count(*) FILTER (WHERE residual_sugar IS NOT NULL AND free_sulfur_dioxide IS NOT NULL) AS n_pairs FROM wine_samples
UNION ALL
SELECT 'residual_sugar' AS feature_a, 'total_sulfur_dioxide' AS feature_b, CASE WHEN count(*) FILTER (WHERE residual_sugar IS NOT NULL AND total_sulfur_dioxide IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN total_sulfur_dioxide IS NOT NULL THEN residual_sugar END) * stddev_samp(CASE WHEN residual_sugar IS NOT NULL THEN total_sulfur_dioxide END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(residual_sugar, total_sulfur_dioxide) / (stddev_samp(CASE WHEN total_sulfur_dioxide IS NOT NULL THEN residual_sugar END) * stddev_samp(CASE WHEN residual_sugar IS NOT NULL THEN total_sulfur_dioxide END)))) END AS r, count(*) FILTER (WHERE residual_sugar IS NOT NULL AND total_sulfur_dioxide IS NOT NULL) AS n_pairs FROM wine_samples
UNION ALL
SELECT 'residual_sugar' AS feature_a, 'density' AS feature_b, CASE WHEN count(*) FILTER (WHERE residual_sugar IS NOT NULL AND density IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN density IS NOT NULL THEN residual_sugar END) * stddev_samp(CASE WHEN residual_sugar IS NOT NULL THEN density END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(residual_sugar, density) / (stddev_samp(CASE WHEN density IS NOT NULL THEN residual_sugar END) * stddev_samp(CASE WHEN residual_sugar IS NOT NULL THEN density END)))) END AS r, count(*) FILTER (WHERE residual_sugar IS NOT NULL AND density IS NOT NULL) AS n_pairs FROM wine_samples
UNION ALL
SELECT 'residual_sugar' AS feature_a, 'ph' AS feature_b, CASE WHEN count(*) FILTER (WHERE residual_sugar IS NOT NULL AND ph IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN ph IS NOT NULL THEN residual_sugar END) * stddev_samp(CASE WHEN residual_sugar IS NOT NULL THEN ph END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(residual_sugar, ph) / (stddev_samp(CASE WHEN ph IS NOT NULL THEN residual_sugar END) * stddev_samp(CASE WHEN residual_sugar IS NOT NULL THEN ph END)))) END AS r, count(*) FILTER (WHERE residual_sugar IS NOT NULL AND ph IS NOT NULL) AS n_pairs FROM wine_samples
UNION ALL
SELECT 'residual_sugar' AS feature_a, 'sulphates' AS feature_b, CASE WHEN count(*) FILTER (WHERE residual_sugar IS NOT NULL AND sulphates IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN sulphates IS NOT NULL THEN residual_sugar END) * stddev_samp(CASE WHEN residual_sugar IS NOT NULL THEN sulphates END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(residual_sugar, sulphates) / (stddev_samp(CASE WHEN sulphates IS NOT NULL THEN residual_sugar END) * stddev_samp(CASE WHEN residual_sugar IS NOT NULL THEN sulphates END)))) END AS r, count(*) FILTER (WHERE residual_sugar IS NOT NULL AND sulphates IS NOT NULL) AS n_pairs FROM wine_samples
UNION ALL
SELECT 'residual_sugar' AS feature_a, 'alcohol' AS feature_b, CASE WHEN count(*) FILTER (WHERE residual_sugar IS NOT NULL AND alcohol IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN alcohol IS NOT NULL THEN residual_sugar END) * stddev_samp(CASE WHEN residual_sugar IS NOT NULL THEN alcohol END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(residual_sugar, alcohol) / (stddev_samp(CASE WHEN alcohol IS NOT NULL THEN residual_sugar END) * stddev_samp(CASE WHEN residual_sugar IS NOT NULL THEN alcohol END)))) END AS r, count(*) FILTER (WHERE residual_sugar IS NOT NULL AND alcohol IS NOT NULL) AS n_pairs FROM wine_samples
UNION ALL
SELECT 'chlorides' AS feature_a, 'fixed_acidity' AS feature_b, CASE WHEN count(*) FILTER (WHERE chlorides IS NOT NULL AND fixed_acidity IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN fixed_acidity IS NOT NULL THEN chlorides END) * stddev_samp(CASE WHEN chlorides IS NOT NULL THEN fixed_acidity END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(chlorides, fixed_acidity) / (stddev_samp(CASE WHEN fixed_acidity IS NOT NULL THEN chlorides END) * stddev_samp(CASE WHEN chlorides IS NOT NULL THEN fixed_acidity END)))) END AS r, count(*) FILTER (WHERE chlorides IS NOT NULL AND fixed_acidity IS NOT NULL) AS n_pairs FROM wine_samples
UNION ALL
SELECT 'chlorides' AS feature_a, 'volatile_acidity' AS feature_b, CASE WHEN count(*) FILTER (WHERE chlorides IS NOT NULL AND volatile_acidity IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN volatile_acidity IS NOT NULL THEN chlorides END) * stddev_samp(CASE WHEN chlorides IS NOT NULL THEN volatile_acidity END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(chlorides, volatile_acidity) / (stddev_samp(CASE WHEN volatile_acidity IS NOT NULL THEN chlorides END) * stddev_samp(CASE WHEN chlorides IS NOT NULL THEN volatile_acidity END)))) END AS r, count(*) FILTER (WHERE chlorides IS NOT NULL AND volatile_acidity IS NOT NULL) AS n_pairs FROM wine_samples
UNION ALL
SELECT 'chlorides' AS feature_a, 'citric_acid' AS feature_b, CASE WHEN count(*) FILTER (WHERE chlorides IS NOT NULL AND citric_acid IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN citric_acid IS NOT NULL THEN chlorides END) * stddev_samp(CASE WHEN chlorides IS NOT NULL THEN citric_acid END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(chlorides, citric_acid) / (stddev_samp(CASE WHEN citric_acid IS NOT NULL THEN chlorides END) * stddev_samp(CASE WHEN chlorides IS NOT NULL THEN citric_acid END)))) END AS r, count(*) FILTER (WHERE chlorides IS NOT NULL AND citric_acid IS NOT NULL) AS n_pairs FROM wine_samples
UNION ALL
SELECT 'chlorides' AS feature_a, 'residual_sugar' AS feature_b, CASE WHEN count(*) FILTER (WHERE chlorides IS NOT NULL AND residual_sugar IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN residual_sugar IS NOT NULL THEN chlorides END) * stddev_samp(CASE WHEN chlorides IS NOT NULL THEN residual_sugar END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(chlorides, residual_sugar) / (stddev_samp(CASE WHEN residual_sugar IS NOT NULL THEN chlorides END) * stddev_samp(CASE WHEN chlorides IS NOT NULL THEN residual_sugar END)))) END AS r, count(*) FILTER (WHERE chlorides IS NOT NULL AND residual_sugar IS NOT NULL) AS n_pairs FROM wine_samples
UNION ALL
SELECT 'chlorides' AS feature_a, 'chlorides' AS feature_b, CASE WHEN (CASE WHEN count(*) FILTER (WHERE chlorides IS NOT NULL AND chlorides IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN chlorides IS NOT NULL THEN chlorides END) * stddev_samp(CASE WHEN chlorides IS NOT NULL THEN chlorides END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(chlorides, chlorides) / (stddev_samp(CASE WHEN chlorides IS NOT NULL THEN chlorides END) * stddev_samp(CASE WHEN chlorides IS NOT NULL THEN chlorides END)))) END) IS NOT NULL THEN 1.0 END AS r, count(*) FILTER (WHERE chlorides IS NOT NULL AND chlorides IS NOT NULL) AS n_pairs FROM wine_samples
UNION ALL
SELECT 'chlorides' AS feature_a, 'free_sulfur_dioxide' AS feature_b, CASE WHEN count(*) FILTER (WHERE chlorides IS NOT NULL AND free_sulfur_dioxide IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN free_sulfur_dioxide IS NOT NULL THEN chlorides END) * stddev_samp(CASE WHEN chlorides IS NOT NULL THEN free_sulfur_dioxide END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(chlorides, free_sulfur_dioxide) / (stddev_samp(CASE WHEN free_sulfur_dioxide IS NOT NULL THEN chlorides END) * stddev_samp(CASE WHEN chlorides IS NOT NULL THEN free_sulfur_dioxide END)))) END AS r, count(*) FILTER (WHERE chlorides IS NOT NULL AND free_sulfur_dioxide IS NOT NULL) AS n_pairs FROM wine_samples
UNION ALL
SELECT 'chlorides' AS feature_a, 'total_sulfur_dioxide' AS feature_b, CASE WHEN count(*) FILTER (WHERE chlorides IS NOT NULL AND total_sulfur_dioxide IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN total_sulfur_dioxide IS NOT NULL THEN chlorides END) * stddev_samp(CASE WHEN chlorides IS NOT NULL THEN total_sulfur_dioxide END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(chlorides, total_sulfur_dioxide) / (stddev_samp(CASE WHEN total_sulfur_dioxide IS NOT NULL THEN chlorides END) * stddev_samp(CASE WHEN chlorides IS NOT NULL THEN total_sulfur_dioxide END)))) END AS r, count(*) FILTER (WHERE chlorides IS NOT NULL AND total_sulfur_dioxide IS NOT NULL) AS n_pairs FROM wine_samples
UNION ALL
SELECT 'chlorides' AS feature_a, 'density' AS feature_b, CASE WHEN count(*) FILTER (WHERE chlorides IS NOT NULL AND density IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN density IS NOT NULL THEN chlorides END) * stddev_samp(CASE WHEN chlorides IS NOT NULL THEN density END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(chlorides, density) / (stddev_samp(CASE WHEN density IS NOT NULL THEN chlorides END) * stddev_samp(CASE WHEN chlorides IS NOT NULL THEN density END)))) END AS r, count(*) FILTER (WHERE chlorides IS NOT NULL AND density IS NOT NULL) AS n_pairs FROM wine_samples
UNION ALL
SELECT 'chlorides' AS feature_a, 'ph' AS feature_b, CASE WHEN count(*) FILTER (WHERE chlorides IS NOT NULL AND ph IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN ph IS NOT NULL THEN chlorides END) * stddev_samp(CASE WHEN chlorides IS NOT NULL THEN ph END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(chlorides, ph) / (stddev_samp(CASE WHEN ph IS NOT NULL THEN chlorides END) * stddev_samp(CASE WHEN chlorides IS NOT NULL THEN ph END)))) END AS r, count(*) FILTER (WHERE chlorides IS NOT NULL AND ph IS NOT NULL) AS n_pairs FROM wine_samples
UNION ALL
SELECT 'chlorides' AS feature_a, 'sulphates' AS feature_b, CASE WHEN count(*) FILTER (WHERE chlorides IS NOT NULL AND sulphates IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN sulphates IS NOT NULL THEN chlorides END) * stddev_samp(CASE WHEN chlorides IS NOT NULL THEN sulphates END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(chlorides, sulphates) / (stddev_samp(CASE WHEN sulphates IS NOT NULL THEN chlorides END) * stddev_samp(CASE WHEN chlorides IS NOT NULL THEN sulphates END)))) END AS r, count(*) FILTER (WHERE chlorides IS NOT NULL AND sulphates IS NOT NULL) AS n_pairs FROM wine_samples
UNION ALL
SELECT 'chlorides' AS feature_a, 'alcohol' AS feature_b, CASE WHEN count(*) FILTER (WHERE chlorides IS NOT NULL AND alcohol IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN alcohol IS NOT NULL THEN chlorides END) * stddev_samp(CASE WHEN chlorides IS NOT NULL THEN alcohol END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(chlorides, alcohol) / (stddev_samp(CASE WHEN alcohol IS NOT NULL THEN chlorides END) * stddev_samp(CASE WHEN chlorides IS NOT NULL THEN alcohol END)))) END AS r, count(*) FILTER (WHERE chlorides IS NOT NULL AND alcohol IS NOT NULL) AS n_pairs FROM wine_samples
UNION ALL
SELECT 'free_sulfur_dioxide' AS feature_a, 'fixed_acidity' AS feature_b, CASE WHEN count(*) FILTER (WHERE free_sulfur_dioxide IS NOT NULL AND fixed_acidity IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN fixed_acidity IS NOT NULL THEN free_sulfur_dioxide END) * stddev_samp(CASE WHEN free_sulfur_dioxide IS NOT NULL THEN fixed_acidity END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(free_sulfur_dioxide, fixed_acidity) / (stddev_samp(CASE WHEN fixed_acidity IS NOT NULL THEN free_sulfur_dioxide END) * stddev_samp(CASE WHEN free_sulfur_dioxide IS NOT NULL THEN fixed_acidity END)))) END AS r, count(*) FILTER (WHERE free_sulfur_dioxide IS NOT NULL AND fixed_acidity IS NOT NULL) AS n_pairs FROM wine_samples
UNION ALL
SELECT 'free_sulfur_dioxide' AS feature_a, 'volatile_acidity' AS feature_b, CASE WHEN count(*) FILTER (WHERE free_sulfur_dioxide IS NOT NULL AND volatile_acidity IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN volatile_acidity IS NOT NULL THEN free_sulfur_dioxide END) * stddev_samp(CASE WHEN free_sulfur_dioxide IS NOT NULL THEN volatile_acidity END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(free_sulfur_dioxide, volatile_acidity) / (stddev_samp(CASE WHEN volatile_acidity IS NOT NULL THEN free_sulfur_dioxide END) * stddev_samp(CASE WHEN free_sulfur_dioxide IS NOT NULL THEN volatile_acidity END)))) END AS r, count(*) FILTER (WHERE free_sulfur_dioxide IS NOT NULL AND volatile_acidity IS NOT NULL) AS n_pairs FROM wine_samples
UNION ALL
SELECT 'free_sulfur_dioxide' AS feature_a, 'citric_acid' AS feature_b, CASE WHEN count(*) FILTER (WHERE free_sulfur_dioxide IS NOT NULL AND citric_acid IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN citric_acid IS NOT NULL THEN free_sulfur_dioxide END) * stddev_samp(CASE WHEN free_sulfur_dioxide IS NOT NULL THEN citric_acid END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(free_sulfur_dioxide, citric_acid) / (stddev_samp(CASE WHEN citric_acid IS NOT NULL THEN free_sulfur_dioxide END) * stddev_samp(CASE WHEN free_sulfur_dioxide IS NOT NULL THEN citric_acid END)))) END AS r, count(*) FILTER (WHERE free_sulfur_dioxide IS NOT NULL AND citric_acid IS NOT NULL) AS n_pairs FROM wine_samples
UNION ALL
SELECT 'free_sulfur_dioxide' AS feature_a, 'residual_sugar' AS feature_b, CASE WHEN count(*) FILTER (WHERE free_sulfur_dioxide IS NOT NULL AND residual_sugar IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN residual_sugar IS NOT NULL THEN free_sulfur_dioxide END) * stddev_samp(CASE WHEN free_sulfur_dioxide IS NOT NULL THEN residual_sugar END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(free_sulfur_dioxide, residual_sugar) / (stddev_samp(CASE WHEN residual_sugar IS NOT NULL THEN free_sulfur_dioxide END) * stddev_samp(CASE WHEN free_sulfur_dioxide IS NOT NULL THEN residual_sugar END)))) END AS r, count(*) FILTER (WHERE free_sulfur_dioxide IS NOT NULL AND residual_sugar IS NOT NULL) AS n_pairs FROM wine_samples
UNION ALL
SELECT 'free_sulfur_dioxide' AS feature_a, 'chlorides' AS feature_b, CASE WHEN count(*) FILTER (WHERE free_sulfur_dioxide IS NOT NULL AND chlorides IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN chlorides IS NOT NULL THEN free_sulfur_dioxide END) * stddev_samp(CASE WHEN free_sulfur_dioxide IS NOT NULL THEN chlorides END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(free_sulfur_dioxide, chlorides) / (stddev_samp(CASE WHEN chlorides IS NOT NULL THEN free_sulfur_dioxide END) * stddev_samp(CASE WHEN free_sulfur_dioxide IS NOT NULL THEN chlorides END)))) END AS r, count(*) FILTER (WHERE free_sulfur_dioxide IS NOT NULL AND chlorides IS NOT NULL) AS n_pairs FROM wine_samples
UNION ALL
SELECT 'free_sulfur_dioxide' AS feature_a, 'free_sulfur_dioxide' AS feature_b, CASE WHEN (CASE WHEN count(*) FILTER (WHERE free_sulfur_dioxide IS NOT NULL AND free_sulfur_dioxide IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN free_sulfur_dioxide IS NOT NULL THEN free_sulfur_dioxide END) * stddev_samp(CASE WHEN free_sulfur_dioxide IS NOT NULL THEN free_sulfur_dioxide END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(free_sulfur_dioxide, free_sulfur_dioxide) / (stddev_samp(CASE WHEN free_sulfur_dioxide IS NOT NULL THEN free_sulfur_dioxide END) * stddev_samp(CASE WHEN free_sulfur_dioxide IS NOT NULL THEN free_sulfur_dioxide END)))) END) IS NOT NULL THEN 1.0 END AS r, count(*) FILTER (WHERE free_sulfur_dioxide IS NOT NULL AND free_sulfur_dioxide IS NOT NULL) AS n_pairs FROM wine_samples
UNION ALL
SELECT 'free_sulfur_dioxide' AS feature_a, 'total_sulfur_dioxide' AS feature_b, CASE WHEN count(*) FILTER (WHERE free_sulfur_dioxide IS NOT NULL AND total_sulfur_dioxide IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN total_sulfur_dioxide IS NOT NULL THEN free_sulfur_dioxide END) * stddev_samp(CASE WHEN free_sulfur_dioxide IS NOT NULL THEN total_sulfur_dioxide END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(free_sulfur_dioxide, total_sulfur_dioxide) / (stddev_samp(CASE WHEN total_sulfur_dioxide IS NOT NULL THEN free_sulfur_dioxide END) * stddev_samp(CASE WHEN free_sulfur_dioxide IS NOT NULL THEN total_sulfur_dioxide END)))) END AS r, count(*) FILTER (WHERE free_sulfur_dioxide IS NOT NULL AND total_sulfur_dioxide IS NOT NULL) AS n_pairs FROM wine_samples
UNION ALL
SELECT 'free_sulfur_dioxide' AS feature_a, 'density' AS feature_b, CASE WHEN count(*) FILTER (WHERE free_sulfur_dioxide IS NOT NULL AND density IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN density IS NOT NULL THEN free_sulfur_dioxide END) * stddev_samp(CASE WHEN free_sulfur_dioxide IS NOT NULL THEN density END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(free_sulfur_dioxide, density) / (stddev_samp(CASE WHEN density IS NOT NULL THEN free_sulfur_dioxide END) * stddev_samp(CASE WHEN free_sulfur_dioxide IS NOT NULL THEN density END)))) END AS r, count(*) FILTER (WHERE free_sulfur_dioxide IS NOT NULL AND density IS NOT NULL) AS n_pairs FROM wine_samples
UNION ALL
SELECT 'free_sulfur_dioxide' AS feature_a, 'ph' AS feature_b, CASE WHEN count(*) FILTER (WHERE free_sulfur_dioxide IS NOT NULL AND ph IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN ph IS NOT NULL THEN free_sulfur_dioxide END) * stddev_samp(CASE WHEN free_sulfur_dioxide IS NOT NULL THEN ph END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(free_sulfur_dioxide, ph) / (stddev_samp(CASE WHEN ph IS NOT NULL THEN free_sulfur_dioxide END) * stddev_samp(CASE WHEN free_sulfur_dioxide IS NOT NULL THEN ph END)))) END AS r, count(*) FILTER (WHERE free_sulfur_dioxide IS NOT NULL AND ph IS NOT NULL) AS n_pairs FROM wine_samples
UNION ALL
SELECT 'free_sulfur_dioxide' AS feature_a, 'sulphates' AS feature_b, CASE WHEN count(*) FILTER (WHERE free_sulfur_dioxide IS NOT NULL AND sulphates IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN sulphates IS NOT NULL THEN free_sulfur_dioxide END) * stddev_samp(CASE WHEN free_sulfur_dioxide IS NOT NULL THEN sulphates END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(free_sulfur_dioxide, sulphates) / (stddev_samp(CASE WHEN sulphates IS NOT NULL THEN free_sulfur_dioxide END) * stddev_samp(CASE WHEN free_sulfur_dioxide IS NOT NULL THEN sulphates END)))) END AS r, count(*) FILTER (WHERE free_sulfur_dioxide IS NOT NULL AND sulphates IS NOT NULL) AS n_pairs FROM wine_samples
UNION ALL
SELECT 'free_sulfur_dioxide' AS feature_a, 'alcohol' AS feature_b, CASE WHEN count(*) FILTER (WHERE free_sulfur_dioxide IS NOT NULL AND alcohol IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN alcohol IS NOT NULL THEN free_sulfur_dioxide END) * stddev_samp(CASE WHEN free_sulfur_dioxide IS NOT NULL THEN alcohol END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(free_sulfur_dioxide, alcohol) / (stddev_samp(CASE WHEN alcohol IS NOT NULL THEN free_sulfur_dioxide END) * stddev_samp(CASE WHEN free_sulfur_dioxide IS NOT NULL THEN alcohol END)))) END AS r, count(*) FILTER (WHERE free_sulfur_dioxide IS NOT NULL AND alcohol IS NOT NULL) AS n_pairs FROM wine_samples
UNION ALL
SELECT 'total_sulfur_dioxide' AS feature_a, 'fixed_acidity' AS feature_b, CASE WHEN count(*) FILTER (WHERE total_sulfur_dioxide IS NOT NULL AND fixed_acidity IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN fixed_acidity IS NOT NULL THEN total_sulfur_dioxide END) * stddev_samp(CASE WHEN total_sulfur_dioxide IS NOT NULL THEN fixed_acidity END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(total_sulfur_dioxide, fixed_acidity) / (stddev_samp(CASE WHEN fixed_acidity IS NOT NULL THEN total_sulfur_dioxide END) * stddev_samp(CASE WHEN total_sulfur_dioxide IS NOT NULL THEN fixed_acidity END)))) END AS r, count(*) FILTER (WHERE total_sulfur_dioxide IS NOT NULL AND fixed_acidity IS NOT NULL) AS n_pairs FROM wine_samples
UNION ALL
SELECT 'total_sulfur_dioxide' AS feature_a, 'volatile_acidity' AS feature_b, CASE WHEN count(*) FILTER (WHERE total_sulfur_dioxide IS NOT NULL AND volatile_acidity IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN volatile_acidity IS NOT NULL THEN total_sulfur_dioxide END) * stddev_samp(CASE WHEN total_sulfur_dioxide IS NOT NULL THEN volatile_acidity END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(total_sulfur_dioxide, volatile_acidity) / (stddev_samp(CASE WHEN volatile_acidity IS NOT NULL THEN total_sulfur_dioxide END) * stddev_samp(CASE WHEN total_sulfur_dioxide IS NOT NULL THEN volatile_acidity END)))) END AS r, count(*) FILTER (WHERE total_sulfur_dioxide IS NOT NULL AND volatile_acidity IS NOT NULL) AS n_pairs FROM wine_samples
UNION ALL
SELECT 'total_sulfur_dioxide' AS feature_a, 'citric_acid' AS feature_b, CASE WHEN count(*) FILTER (WHERE total_sulfur_dioxide IS NOT NULL AND citric_acid IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN citric_acid IS NOT NULL THEN total_sulfur_dioxide END) * stddev_samp(CASE WHEN total_sulfur_dioxide IS NOT NULL THEN citric_acid END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(total_sulfur_dioxide, citric_acid) / (stddev_samp(CASE WHEN citric_acid IS NOT NULL THEN total_sulfur_dioxide END) * stddev_samp(CASE WHEN total_sulfur_dioxide IS NOT NULL THEN citric_acid END)))) END AS r, count(*) FILTER (WHERE total_sulfur_dioxide IS NOT NULL AND citric_acid IS NOT NULL) AS n_pairs FROM wine_samples
UNION ALL
SELECT 'total_sulfur_dioxide' AS feature_a, 'residual_sugar' AS feature_b, CASE WHEN count(*) FILTER (WHERE total_sulfur_dioxide IS NOT NULL AND residual_sugar IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN residual_sugar IS NOT NULL THEN total_sulfur_dioxide END) * stddev_samp(CASE WHEN total_sulfur_dioxide IS NOT NULL THEN residual_sugar END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(total_sulfur_dioxide, residual_sugar) / (stddev_samp(CASE WHEN residual_sugar IS NOT NULL THEN total_sulfur_dioxide END) * stddev_samp(CASE WHEN total_sulfur_dioxide IS NOT NULL THEN residual_sugar END)))) END AS r, count(*) FILTER (WHERE total_sulfur_dioxide IS NOT NULL AND residual_sugar IS NOT NULL) AS n_pairs FROM wine_samples
UNION ALL
SELECT 'total_sulfur_dioxide' AS feature_a, 'chlorides' AS feature_b, CASE WHEN count(*) FILTER (WHERE total_sulfur_dioxide IS NOT NULL AND chlorides IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN chlorides IS NOT NULL THEN total_sulfur_dioxide END) * stddev_samp(CASE WHEN total_sulfur_dioxide IS NOT NULL THEN chlorides END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(total_sulfur_dioxide, chlorides) / (stddev_samp(CASE WHEN chlorides IS NOT NULL THEN total_sulfur_dioxide END) * stddev_samp(CASE WHEN total_sulfur_dioxide IS NOT NULL THEN chlorides END)))) END AS r, count(*) FILTER (WHERE total_sulfur_dioxide IS NOT NULL AND chlorides IS NOT NULL) AS n_pairs FROM wine_samples
UNION ALL
SELECT 'total_sulfur_dioxide' AS feature_a, 'free_sulfur_dioxide' AS feature_b, CASE WHEN count(*) FILTER (WHERE total_sulfur_dioxide IS NOT NULL AND free_sulfur_dioxide IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN free_sulfur_dioxide IS NOT NULL THEN total_sulfur_dioxide END) * stddev_samp(CASE WHEN total_sulfur_dioxide IS NOT NULL THEN free_sulfur_dioxide END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(total_sulfur_dioxide, free_sulfur_dioxide) / (stddev_samp(CASE WHEN free_sulfur_dioxide IS NOT NULL THEN total_sulfur_dioxide END) * stddev_samp(CASE WHEN total_sulfur_dioxide IS NOT NULL THEN free_sulfur_dioxide END)))) END AS r, count(*) FILTER (WHERE total_sulfur_dioxide IS NOT NULL AND free_sulfur_dioxide IS NOT NULL) AS n_pairs FROM wine_samples
UNION ALL
SELECT 'total_sulfur_dioxide' AS feature_a, 'total_sulfur_dioxide' AS feature_b, CASE WHEN (CASE WHEN count(*) FILTER (WHERE total_sulfur_dioxide IS NOT NULL AND total_sulfur_dioxide IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN total_sulfur_dioxide IS NOT NULL THEN total_sulfur_dioxide END) * stddev_samp(CASE WHEN total_sulfur_dioxide IS NOT NULL THEN total_sulfur_dioxide END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(total_sulfur_dioxide, total_sulfur_dioxide) / (stddev_samp(CASE WHEN total_sulfur_dioxide IS NOT NULL THEN total_sulfur_dioxide END) * stddev_samp(CASE WHEN total_sulfur_dioxide IS NOT NULL THEN total_sulfur_dioxide END)))) END) IS NOT NULL THEN 1.0 END AS r, count(*) FILTER (WHERE total_sulfur_dioxide IS NOT NULL AND total_sulfur_dioxide IS NOT NULL) AS n_pairs FROM wine_samples
UNION ALL
SELECT 'total_sulfur_dioxide' AS feature_a, 'density' AS feature_b, CASE WHEN count(*) FILTER (WHERE total_sulfur_dioxide IS NOT NULL AND density IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN density IS NOT NULL THEN total_sulfur_dioxide END) * stddev_samp(CASE WHEN total_sulfur_dioxide IS NOT NULL THEN density END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(total_sulfur_dioxide, density) / (stddev_samp(CASE WHEN density IS NOT NULL THEN total_sulfur_dioxide END) * stddev_samp(CASE WHEN total_sulfur_dioxide IS NOT NULL THEN density END)))) END AS r, count(*) FILTER (WHERE total_sulfur_dioxide IS NOT NULL AND density IS NOT NULL) AS n_pairs FROM wine_samples
UNION ALL
SELECT 'total_sulfur_dioxide' AS feature_a, 'ph' AS feature_b, CASE WHEN count(*) FILTER (WHERE total_sulfur_dioxide IS NOT NULL AND ph IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN ph IS NOT NULL THEN total_sulfur_dioxide END) * stddev_samp(CASE WHEN total_sulfur_dioxide IS NOT NULL THEN ph END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(total_sulfur_dioxide, ph) / (stddev_samp(CASE WHEN ph IS NOT NULL THEN total_sulfur_dioxide END) * stddev_samp(CASE WHEN total_sulfur_dioxide IS NOT NULL THEN ph END)))) END AS r, count(*) FILTER (WHERE total_sulfur_dioxide IS NOT NULL AND ph IS NOT NULL) AS n_pairs FROM wine_samples
UNION ALL
SELECT 'total_sulfur_dioxide' AS feature_a, 'sulphates' AS feature_b, CASE WHEN count(*) FILTER (WHERE total_sulfur_dioxide IS NOT NULL AND sulphates IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN sulphates IS NOT NULL THEN total_sulfur_dioxide END) * stddev_samp(CASE WHEN total_sulfur_dioxide IS NOT NULL THEN sulphates END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(total_sulfur_dioxide, sulphates) / (stddev_samp(CASE WHEN sulphates IS NOT NULL THEN total_sulfur_dioxide END) * stddev_samp(CASE WHEN total_sulfur_dioxide IS NOT NULL THEN sulphates END)))) END AS r, count(*) FILTER (WHERE total_sulfur_dioxide IS NOT NULL AND sulphates IS NOT NULL) AS n_pairs FROM wine_samples
UNION ALL
SELECT 'total_sulfur_dioxide' AS feature_a, 'alcohol' AS feature_b, CASE WHEN count(*) FILTER (WHERE total_sulfur_dioxide IS NOT NULL AND alcohol IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN alcohol IS NOT NULL THEN total_sulfur_dioxide END) * stddev_samp(CASE WHEN total_sulfur_dioxide IS NOT NULL THEN alcohol END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(total_sulfur_dioxide, alcohol) / (stddev_samp(CASE WHEN alcohol IS NOT NULL THEN total_sulfur_dioxide END) * stddev_samp(CASE WHEN total_sulfur_dioxide IS NOT NULL THEN alcohol END)))) END AS r, count(*) FILTER (WHERE total_sulfur_dioxide IS NOT NULL AND alcohol IS NOT NULL) AS n_pairs FROM wine_samples
UNION ALL
SELECT 'density' AS feature_a, 'fixed_acidity' AS feature_b, CASE WHEN count(*) FILTER (WHERE density IS NOT NULL AND fixed_acidity IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN fixed_acidity IS NOT NULL THEN density END) * stddev_samp(CASE WHEN density IS NOT NULL THEN fixed_acidity END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(density, fixed_acidity) / (stddev_samp(CASE WHEN fixed_acidity IS NOT NULL THEN density END) * stddev_samp(CASE WHEN density IS NOT NULL THEN fixed_acidity END)))) END AS r, count(*) FILTER (WHERE density IS NOT NULL AND fixed_acidity IS NOT NULL) AS n_pairs FROM wine_samples
UNION ALL
SELECT 'density' AS feature_a, 'volatile_acidity' AS feature_b, CASE WHEN count(*) FILTER (WHERE density IS NOT NULL AND volatile_acidity IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN volatile_acidity IS NOT NULL THEN density END) * stddev_samp(CASE WHEN density IS NOT NULL THEN volatile_acidity END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(density, volatile_acidity) / (stddev_samp(CASE WHEN volatile_acidity IS NOT NULL THEN density END) * stddev_samp(CASE WHEN density IS NOT NULL THEN volatile_acidity END)))) END AS r, count(*) FILTER (WHERE density IS NOT NULL AND volatile_acidity IS NOT NULL) AS n_pairs FROM wine_samples
UNION ALL
SELECT 'density' AS feature_a, 'citric_acid' AS feature_b, CASE WHEN count(*) FILTER (WHERE density IS NOT NULL AND citric_acid IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN citric_acid IS NOT NULL THEN density END) * stddev_samp(CASE WHEN density IS NOT NULL THEN citric_acid END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(density, citric_acid) / (stddev_samp(CASE WHEN citric_acid IS NOT NULL THEN density END) * stddev_samp(CASE WHEN density IS NOT NULL THEN citric_acid END)))) END AS r, count(*) FILTER (WHERE density IS NOT NULL AND citric_acid IS NOT NULL) AS n_pairs FROM wine_samples
UNION ALL
SELECT 'density' AS feature_a, 'residual_sugar' AS feature_b, CASE WHEN count(*) FILTER (WHERE density IS NOT NULL AND residual_sugar IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN residual_sugar IS NOT NULL THEN density END) * stddev_samp(CASE WHEN density IS NOT NULL THEN residual_sugar END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(density, residual_sugar) / (stddev_samp(CASE WHEN residual_sugar IS NOT NULL THEN density END) * stddev_samp(CASE WHEN density IS NOT NULL THEN residual_sugar END)))) END AS r, count(*) FILTER (WHERE density IS NOT NULL AND residual_sugar IS NOT NULL) AS n_pairs FROM wine_samples
UNION ALL
SELECT 'density' AS feature_a, 'chlorides' AS feature_b, CASE WHEN count(*) FILTER (WHERE density IS NOT NULL AND chlorides IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN chlorides IS NOT NULL THEN density END) * stddev_samp(CASE WHEN density IS NOT NULL THEN chlorides END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(density, chlorides) / (stddev_samp(CASE WHEN chlorides IS NOT NULL THEN density END) * stddev_samp(CASE WHEN density IS NOT NULL THEN chlorides END)))) END AS r, count(*) FILTER (WHERE density IS NOT NULL AND chlorides IS NOT NULL) AS n_pairs FROM wine_samples
UNION ALL
SELECT 'density' AS feature_a, 'free_sulfur_dioxide' AS feature_b, CASE WHEN count(*) FILTER (WHERE density IS NOT NULL AND free_sulfur_dioxide IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN free_sulfur_dioxide IS NOT NULL THEN density END) * stddev_samp(CASE WHEN density IS NOT NULL THEN free_sulfur_dioxide END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(density, free_sulfur_dioxide) / (stddev_samp(CASE WHEN free_sulfur_dioxide IS NOT NULL THEN density END) * stddev_samp(CASE WHEN density IS NOT NULL THEN free_sulfur_dioxide END)))) END AS r, count(*) FILTER (WHERE density IS NOT NULL AND free_sulfur_dioxide IS NOT NULL) AS n_pairs FROM wine_samples
UNION ALL
SELECT 'density' AS feature_a, 'total_sulfur_dioxide' AS feature_b, CASE WHEN count(*) FILTER (WHERE density IS NOT NULL AND total_sulfur_dioxide IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN total_sulfur_dioxide IS NOT NULL THEN density END) * stddev_samp(CASE WHEN density IS NOT NULL THEN total_sulfur_dioxide END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(density, total_sulfur_dioxide) / (stddev_samp(CASE WHEN total_sulfur_dioxide IS NOT NULL THEN density END) * stddev_samp(CASE WHEN density IS NOT NULL THEN total_sulfur_dioxide END)))) END AS r, count(*) FILTER (WHERE density IS NOT NULL AND total_sulfur_dioxide IS NOT NULL) AS n_pairs FROM wine_samples
UNION ALL
SELECT 'density' AS feature_a, 'density' AS feature_b, CASE WHEN (CASE WHEN count(*) FILTER (WHERE density IS NOT NULL AND density IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN density IS NOT NULL THEN density END) * stddev_samp(CASE WHEN density IS NOT NULL THEN density END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(density, density) / (stddev_samp(CASE WHEN density IS NOT NULL THEN density END) * stddev_samp(CASE WHEN density IS NOT NULL THEN density END)))) END) IS NOT NULL THEN 1.0 END AS r, count(*) FILTER (WHERE density IS NOT NULL AND density IS NOT NULL) AS n_pairs FROM wine_samples
UNION ALL
SELECT 'density' AS feature_a, 'ph' AS feature_b, CASE WHEN count(*) FILTER (WHERE density IS NOT NULL AND ph IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN ph IS NOT NULL THEN density END) * stddev_samp(CASE WHEN density IS NOT NULL THEN ph END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(density, ph) / (stddev_samp(CASE WHEN ph IS NOT NULL THEN density END) * stddev_samp(CASE WHEN density IS NOT NULL THEN ph END)))) END AS r, count(*) FILTER (WHERE density IS NOT NULL AND ph IS NOT NULL) AS n_pairs FROM wine_samples
UNION ALL
SELECT 'density' AS feature_a, 'sulphates' AS feature_b, CASE WHEN count(*) FILTER (WHERE density IS NOT NULL AND sulphates IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN sulphates IS NOT NULL THEN density END) * stddev_samp(CASE WHEN density IS NOT NULL THEN sulphates END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(density, sulphates) / (stddev_samp(CASE WHEN sulphates IS NOT NULL THEN density END) * stddev_samp(CASE WHEN density IS NOT NULL THEN sulphates END)))) END AS r, count(*) FILTER (WHERE density IS NOT NULL AND sulphates IS NOT NULL) AS n_pairs FROM wine_samples
UNION ALL
SELECT 'density' AS feature_a, 'alcohol' AS feature_b, CASE WHEN count(*) FILTER (WHERE density IS NOT NULL AND alcohol IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN alcohol IS NOT NULL THEN density END) * stddev_samp(CASE WHEN density IS NOT NULL THEN alcohol END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(density, alcohol) / (stddev_samp(CASE WHEN alcohol IS NOT NULL THEN density END) * stddev_samp(CASE WHEN density IS NOT NULL THEN alcohol END)))) END AS r, count(*) FILTER (WHERE density IS NOT NULL AND alcohol IS NOT NULL) AS n_pairs FROM wine_samples
UNION ALL
SELECT 'ph' AS feature_a, 'fixed_acidity' AS feature_b, CASE WHEN count(*) FILTER (WHERE ph IS NOT NULL AND fixed_acidity IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN fixed_acidity IS NOT NULL THEN ph END) * stddev_samp(CASE WHEN ph IS NOT NULL THEN fixed_acidity END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(ph, fixed_acidity) / (stddev_samp(CASE WHEN fixed_acidity IS NOT NULL THEN ph END) * stddev_samp(CASE WHEN ph IS NOT NULL THEN fixed_acidity END)))) END AS r, count(*) FILTER (WHERE ph IS NOT NULL AND fixed_acidity IS NOT NULL) AS n_pairs FROM wine_samples
UNION ALL
SELECT 'ph' AS feature_a, 'volatile_acidity' AS feature_b, CASE WHEN count(*) FILTER (WHERE ph IS NOT NULL AND volatile_acidity IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN volatile_acidity IS NOT NULL THEN ph END) * stddev_samp(CASE WHEN ph IS NOT NULL THEN volatile_acidity END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(ph, volatile_acidity) / (stddev_samp(CASE WHEN volatile_acidity IS NOT NULL THEN ph END) * stddev_samp(CASE WHEN ph IS NOT NULL THEN volatile_acidity END)))) END AS r, count(*) FILTER (WHERE ph IS NOT NULL AND volatile_acidity IS NOT NULL) AS n_pairs FROM wine_samples
UNION ALL
SELECT 'ph' AS feature_a, 'citric_acid' AS feature_b, CASE WHEN count(*) FILTER (WHERE ph IS NOT NULL AND citric_acid IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN citric_acid IS NOT NULL THEN ph END) * stddev_samp(CASE WHEN ph IS NOT NULL THEN citric_acid END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(ph, citric_acid) / (stddev_samp(CASE WHEN citric_acid IS NOT NULL THEN ph END) * stddev_samp(CASE WHEN ph IS NOT NULL THEN citric_acid END)))) END AS r, count(*) FILTER (WHERE ph IS NOT NULL AND citric_acid IS NOT NULL) AS n_pairs FROM wine_samples
UNION ALL
SELECT 'ph' AS feature_a, 'residual_sugar' AS feature_b, CASE WHEN count(*) FILTER (WHERE ph IS NOT NULL AND residual_sugar IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN residual_sugar IS NOT NULL THEN ph END) * stddev_samp(CASE WHEN ph IS NOT NULL THEN residual_sugar END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(ph, residual_sugar) / (stddev_samp(CASE WHEN residual_sugar IS NOT NULL THEN ph END) * stddev_samp(CASE WHEN ph IS NOT NULL THEN residual_sugar END)))) END AS r, count(*) FILTER (WHERE ph IS NOT NULL AND residual_sugar IS NOT NULL) AS n_pairs FROM wine_samples
UNION ALL
SELECT 'ph' AS feature_a, 'chlorides' AS feature_b, CASE WHEN count(*) FILTER (WHERE ph IS NOT NULL AND chlorides IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN chlorides IS NOT NULL THEN ph END) * stddev_samp(CASE WHEN ph IS NOT NULL THEN chlorides END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(ph, chlorides) / (stddev_samp(CASE WHEN chlorides IS NOT NULL THEN ph END) * stddev_samp(CASE WHEN ph IS NOT NULL THEN chlorides END)))) END AS r, count(*) FILTER (WHERE ph IS NOT NULL AND chlorides IS NOT NULL) AS n_pairs FROM wine_samples
UNION ALL
SELECT 'ph' AS feature_a, 'free_sulfur_dioxide' AS feature_b, CASE WHEN count(*) FILTER (WHERE ph IS NOT NULL AND free_sulfur_dioxide IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN free_sulfur_dioxide IS NOT NULL THEN ph END) * stddev_samp(CASE WHEN ph IS NOT NULL THEN free_sulfur_dioxide END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(ph, free_sulfur_dioxide) / (stddev_samp(CASE WHEN free_sulfur_dioxide IS NOT NULL THEN ph END) * stddev_samp(CASE WHEN ph IS NOT NULL THEN free_sulfur_dioxide END)))) END AS r, count(*) FILTER (WHERE ph IS NOT NULL AND free_sulfur_dioxide IS NOT NULL) AS n_pairs FROM wine_samples
UNION ALL
SELECT 'ph' AS feature_a, 'total_sulfur_dioxide' AS feature_b, CASE WHEN count(*) FILTER (WHERE ph IS NOT NULL AND total_sulfur_dioxide IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN total_sulfur_dioxide IS NOT NULL THEN ph END) * stddev_samp(CASE WHEN ph IS NOT NULL THEN total_sulfur_dioxide END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(ph, total_sulfur_dioxide) / (stddev_samp(CASE WHEN total_sulfur_dioxide IS NOT NULL THEN ph END) * stddev_samp(CASE WHEN ph IS NOT NULL THEN total_sulfur_dioxide END)))) END AS r, count(*) FILTER (WHERE ph IS NOT NULL AND total_sulfur_dioxide IS NOT NULL) AS n_pairs FROM wine_samples
UNION ALL
SELECT 'ph' AS feature_a, 'density' AS feature_b, CASE WHEN count(*) FILTER (WHERE ph IS NOT NULL AND density IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN density IS NOT NULL THEN ph END) * stddev_samp(CASE WHEN ph IS NOT NULL THEN density END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(ph, density) / (stddev_samp(CASE WHEN density IS NOT NULL THEN ph END) * stddev_samp(CASE WHEN ph IS NOT NULL THEN density END)))) END AS r, count(*) FILTER (WHERE ph IS NOT NULL AND density IS NOT NULL) AS n_pairs FROM wine_samples
UNION ALL
SELECT 'ph' AS feature_a, 'ph' AS feature_b, CASE WHEN (CASE WHEN count(*) FILTER (WHERE ph IS NOT NULL AND ph IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN ph IS NOT NULL THEN ph END) * stddev_samp(CASE WHEN ph IS NOT NULL THEN ph END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(ph, ph) / (stddev_samp(CASE WHEN ph IS NOT NULL THEN ph END) * stddev_samp(CASE WHEN ph IS NOT NULL THEN ph END)))) END) IS NOT NULL THEN 1.0 END AS r, count(*) FILTER (WHERE ph IS NOT NULL AND ph IS NOT NULL) AS n_pairs FROM wine_samples
UNION ALL
SELECT 'ph' AS feature_a, 'sulphates' AS feature_b, CASE WHEN count(*) FILTER (WHERE ph IS NOT NULL AND sulphates IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN sulphates IS NOT NULL THEN ph END) * stddev_samp(CASE WHEN ph IS NOT NULL THEN sulphates END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(ph, sulphates) / (stddev_samp(CASE WHEN sulphates IS NOT NULL THEN ph END) * stddev_samp(CASE WHEN ph IS NOT NULL THEN sulphates END)))) END AS r, count(*) FILTER (WHERE ph IS NOT NULL AND sulphates IS NOT NULL) AS n_pairs FROM wine_samples
UNION ALL
SELECT 'ph' AS feature_a, 'alcohol' AS feature_b, CASE WHEN count(*) FILTER (WHERE ph IS NOT NULL AND alcohol IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN alcohol IS NOT NULL THEN ph END) * stddev_samp(CASE WHEN ph IS NOT NULL THEN alcohol END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(ph, alcohol) / (stddev_samp(CASE WHEN alcohol IS NOT NULL THEN ph END) * stddev_samp(CASE WHEN ph IS NOT NULL THEN alcohol END)))) END AS r, count(*) FILTER (WHERE ph IS NOT NULL AND alcohol IS NOT NULL) AS n_pairs FROM wine_samples
UNION ALL
SELECT 'sulphates' AS feature_a, 'fixed_acidity' AS feature_b, CASE WHEN count(*) FILTER (WHERE sulphates IS NOT NULL AND fixed_acidity IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN fixed_acidity IS NOT NULL THEN sulphates END) * stddev_samp(CASE WHEN sulphates IS NOT NULL THEN fixed_acidity END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(sulphates, fixed_acidity) / (stddev_samp(CASE WHEN fixed_acidity IS NOT NULL THEN sulphates END) * stddev_samp(CASE WHEN sulphates IS NOT NULL THEN fixed_acidity END)))) END AS r, count(*) FILTER (WHERE sulphates IS NOT NULL AND fixed_acidity IS NOT NULL) AS n_pairs FROM wine_samples
UNION ALL
SELECT 'sulphates' AS feature_a, 'volatile_acidity' AS feature_b, CASE WHEN count(*) FILTER (WHERE sulphates IS NOT NULL AND volatile_acidity IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN volatile_acidity IS NOT NULL THEN sulphates END) * stddev_samp(CASE WHEN sulphates IS NOT NULL THEN volatile_acidity END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(sulphates, volatile_acidity) / (stddev_samp(CASE WHEN volatile_acidity IS NOT NULL THEN sulphates END) * stddev_samp(CASE WHEN sulphates IS NOT NULL THEN volatile_acidity END)))) END AS r, count(*) FILTER (WHERE sulphates IS NOT NULL AND volatile_acidity IS NOT NULL) AS n_pairs FROM wine_samples
UNION ALL
SELECT 'sulphates' AS feature_a, 'citric_acid' AS feature_b, CASE WHEN count(*) FILTER (WHERE sulphates IS NOT NULL AND citric_acid IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN citric_acid IS NOT NULL THEN sulphates END) * stddev_samp(CASE WHEN sulphates IS NOT NULL THEN citric_acid END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(sulphates, citric_acid) / (stddev_samp(CASE WHEN citric_acid IS NOT NULL THEN sulphates END) * stddev_samp(CASE WHEN sulphates IS NOT NULL THEN citric_acid END)))) END AS r, count(*) FILTER (WHERE sulphates IS NOT NULL AND citric_acid IS NOT NULL) AS n_pairs FROM wine_samples
UNION ALL
SELECT 'sulphates' AS feature_a, 'residual_sugar' AS feature_b, CASE WHEN count(*) FILTER (WHERE sulphates IS NOT NULL AND residual_sugar IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN residual_sugar IS NOT NULL THEN sulphates END) * stddev_samp(CASE WHEN sulphates IS NOT NULL THEN residual_sugar END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(sulphates, residual_sugar) / (stddev_samp(CASE WHEN residual_sugar IS NOT NULL THEN sulphates END) * stddev_samp(CASE WHEN sulphates IS NOT NULL THEN residual_sugar END)))) END AS r, count(*) FILTER (WHERE sulphates IS NOT NULL AND residual_sugar IS NOT NULL) AS n_pairs FROM wine_samples
UNION ALL
SELECT 'sulphates' AS feature_a, 'chlorides' AS feature_b, CASE WHEN count(*) FILTER (WHERE sulphates IS NOT NULL AND chlorides IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN chlorides IS NOT NULL THEN sulphates END) * stddev_samp(CASE WHEN sulphates IS NOT NULL THEN chlorides END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(sulphates, chlorides) / (stddev_samp(CASE WHEN chlorides IS NOT NULL THEN sulphates END) * stddev_samp(CASE WHEN sulphates IS NOT NULL THEN chlorides END)))) END AS r, count(*) FILTER (WHERE sulphates IS NOT NULL AND chlorides IS NOT NULL) AS n_pairs FROM wine_samples
UNION ALL
SELECT 'sulphates' AS feature_a, 'free_sulfur_dioxide' AS feature_b, CASE WHEN count(*) FILTER (WHERE sulphates IS NOT NULL AND free_sulfur_dioxide IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN free_sulfur_dioxide IS NOT NULL THEN sulphates END) * stddev_samp(CASE WHEN sulphates IS NOT NULL THEN free_sulfur_dioxide END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(sulphates, free_sulfur_dioxide) / (stddev_samp(CASE WHEN free_sulfur_dioxide IS NOT NULL THEN sulphates END) * stddev_samp(CASE WHEN sulphates IS NOT NULL THEN free_sulfur_dioxide END)))) END AS r, count(*) FILTER (WHERE sulphates IS NOT NULL AND free_sulfur_dioxide IS NOT NULL) AS n_pairs FROM wine_samples
UNION ALL
SELECT 'sulphates' AS feature_a, 'total_sulfur_dioxide' AS feature_b, CASE WHEN count(*) FILTER (WHERE sulphates IS NOT NULL AND total_sulfur_dioxide IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN total_sulfur_dioxide IS NOT NULL THEN sulphates END) * stddev_samp(CASE WHEN sulphates IS NOT NULL THEN total_sulfur_dioxide END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(sulphates, total_sulfur_dioxide) / (stddev_samp(CASE WHEN total_sulfur_dioxide IS NOT NULL THEN sulphates END) * stddev_samp(CASE WHEN sulphates IS NOT NULL THEN total_sulfur_dioxide END)))) END AS r, count(*) FILTER (WHERE sulphates IS NOT NULL AND total_sulfur_dioxide IS NOT NULL) AS n_pairs FROM wine_samples
UNION ALL
SELECT 'sulphates' AS feature_a, 'density' AS feature_b, CASE WHEN count(*) FILTER (WHERE sulphates IS NOT NULL AND density IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN density IS NOT NULL THEN sulphates END) * stddev_samp(CASE WHEN sulphates IS NOT NULL THEN density END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(sulphates, density) / (stddev_samp(CASE WHEN density IS NOT NULL THEN sulphates END) * stddev_samp(CASE WHEN sulphates IS NOT NULL THEN density END)))) END AS r, count(*) FILTER (WHERE sulphates IS NOT NULL AND density IS NOT NULL) AS n_pairs FROM wine_samples
UNION ALL
SELECT 'sulphates' AS feature_a, 'ph' AS feature_b, CASE WHEN count(*) FILTER (WHERE sulphates IS NOT NULL AND ph IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN ph IS NOT NULL THEN sulphates END) * stddev_samp(CASE WHEN sulphates IS NOT NULL THEN ph END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(sulphates, ph) / (stddev_samp(CASE WHEN ph IS NOT NULL THEN sulphates END) * stddev_samp(CASE WHEN sulphates IS NOT NULL THEN ph END)))) END AS r, count(*) FILTER (WHERE sulphates IS NOT NULL AND ph IS NOT NULL) AS n_pairs FROM wine_samples
UNION ALL
SELECT 'sulphates' AS feature_a, 'sulphates' AS feature_b, CASE WHEN (CASE WHEN count(*) FILTER (WHERE sulphates IS NOT NULL AND sulphates IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN sulphates IS NOT NULL THEN sulphates END) * stddev_samp(CASE WHEN sulphates IS NOT NULL THEN sulphates END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(sulphates, sulphates) / (stddev_samp(CASE WHEN sulphates IS NOT NULL THEN sulphates END) * stddev_samp(CASE WHEN sulphates IS NOT NULL THEN sulphates END)))) END) IS NOT NULL THEN 1.0 END AS r, count(*) FILTER (WHERE sulphates IS NOT NULL AND sulphates IS NOT NULL) AS n_pairs FROM wine_samples
UNION ALL
SELECT 'sulphates' AS feature_a, 'alcohol' AS feature_b, CASE WHEN count(*) FILTER (WHERE sulphates IS NOT NULL AND alcohol IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN alcohol IS NOT NULL THEN sulphates END) * stddev_samp(CASE WHEN sulphates IS NOT NULL THEN alcohol END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(sulphates, alcohol) / (stddev_samp(CASE WHEN alcohol IS NOT NULL THEN sulphates END) * stddev_samp(CASE WHEN sulphates IS NOT NULL THEN alcohol END)))) END AS r, count(*) FILTER (WHERE sulphates IS NOT NULL AND alcohol IS NOT NULL) AS n_pairs FROM wine_samples
UNION ALL
SELECT 'alcohol' AS feature_a, 'fixed_acidity' AS feature_b, CASE WHEN count(*) FILTER (WHERE alcohol IS NOT NULL AND fixed_acidity IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN fixed_acidity IS NOT NULL THEN alcohol END) * stddev_samp(CASE WHEN alcohol IS NOT NULL THEN fixed_acidity END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(alcohol, fixed_acidity) / (stddev_samp(CASE WHEN fixed_acidity IS NOT NULL THEN alcohol END) * stddev_samp(CASE WHEN alcohol IS NOT NULL THEN fixed_acidity END)))) END AS r, count(*) FILTER (WHERE alcohol IS NOT NULL AND fixed_acidity IS NOT NULL) AS n_pairs FROM wine_samples
UNION ALL
SELECT 'alcohol' AS feature_a, 'volatile_acidity' AS feature_b, CASE WHEN count(*) FILTER (WHERE alcohol IS NOT NULL AND volatile_acidity IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN volatile_acidity IS NOT NULL THEN alcohol END) * stddev_samp(CASE WHEN alcohol IS NOT NULL THEN volatile_acidity END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(alcohol, volatile_acidity) / (stddev_samp(CASE WHEN volatile_acidity IS NOT NULL THEN alcohol END) * stddev_samp(CASE WHEN alcohol IS NOT NULL THEN volatile_acidity END)))) END AS r, count(*) FILTER (WHERE alcohol IS NOT NULL AND volatile_acidity IS NOT NULL) AS n_pairs FROM wine_samples
UNION ALL
SELECT 'alcohol' AS feature_a, 'citric_acid' AS feature_b, CASE WHEN count(*) FILTER (WHERE alcohol IS NOT NULL AND citric_acid IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN citric_acid IS NOT NULL THEN alcohol END) * stddev_samp(CASE WHEN alcohol IS NOT NULL THEN citric_acid END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(alcohol, citric_acid) / (stddev_samp(CASE WHEN citric_acid IS NOT NULL THEN alcohol END) * stddev_samp(CASE WHEN alcohol IS NOT NULL THEN citric_acid END)))) END AS r, count(*) FILTER (WHERE alcohol IS NOT NULL AND citric_acid IS NOT NULL) AS n_pairs FROM wine_samples
UNION ALL
SELECT 'alcohol' AS feature_a, 'residual_sugar' AS feature_b, CASE WHEN count(*) FILTER (WHERE alcohol IS NOT NULL AND residual_sugar IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN residual_sugar IS NOT NULL THEN alcohol END) * stddev_samp(CASE WHEN alcohol IS NOT NULL THEN residual_sugar END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(alcohol, residual_sugar) / (stddev_samp(CASE WHEN residual_sugar IS NOT NULL THEN alcohol END) * stddev_samp(CASE WHEN alcohol IS NOT NULL THEN residual_sugar END)))) END AS r, count(*) FILTER (WHERE alcohol IS NOT NULL AND residual_sugar IS NOT NULL) AS n_pairs FROM wine_samples
UNION ALL
SELECT 'alcohol' AS feature_a, 'chlorides' AS feature_b, CASE WHEN count(*) FILTER (WHERE alcohol IS NOT NULL AND chlorides IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN chlorides IS NOT NULL THEN alcohol END) * stddev_samp(CASE WHEN alcohol IS NOT NULL THEN chlorides END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(alcohol, chlorides) / (stddev_samp(CASE WHEN chlorides IS NOT NULL THEN alcohol END) * stddev_samp(CASE WHEN alcohol IS NOT NULL THEN chlorides END)))) END AS r, count(*) FILTER (WHERE alcohol IS NOT NULL AND chlorides IS NOT NULL) AS n_pairs FROM wine_samples
UNION ALL
SELECT 'alcohol' AS feature_a, 'free_sulfur_dioxide' AS feature_b, CASE WHEN count(*) FILTER (WHERE alcohol IS NOT NULL AND free_sulfur_dioxide IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN free_sulfur_dioxide IS NOT NULL THEN alcohol END) * stddev_samp(CASE WHEN alcohol IS NOT NULL THEN free_sulfur_dioxide END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(alcohol, free_sulfur_dioxide) / (stddev_samp(CASE WHEN free_sulfur_dioxide IS NOT NULL THEN alcohol END) * stddev_samp(CASE WHEN alcohol IS NOT NULL THEN free_sulfur_dioxide END)))) END AS r, count(*) FILTER (WHERE alcohol IS NOT NULL AND free_sulfur_dioxide IS NOT NULL) AS n_pairs FROM wine_samples
UNION ALL
SELECT 'alcohol' AS feature_a, 'total_sulfur_dioxide' AS feature_b, CASE WHEN count(*) FILTER (WHERE alcohol IS NOT NULL AND total_sulfur_dioxide IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN total_sulfur_dioxide IS NOT NULL THEN alcohol END) * stddev_samp(CASE WHEN alcohol IS NOT NULL THEN total_sulfur_dioxide END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(alcohol, total_sulfur_dioxide) / (stddev_samp(CASE WHEN total_sulfur_dioxide IS NOT NULL THEN alcohol END) * stddev_samp(CASE WHEN alcohol IS NOT NULL THEN total_sulfur_dioxide END)))) END AS r, count(*) FILTER (WHERE alcohol IS NOT NULL AND total_sulfur_dioxide IS NOT NULL) AS n_pairs FROM wine_samples
UNION ALL
SELECT 'alcohol' AS feature_a, 'density' AS feature_b, CASE WHEN count(*) FILTER (WHERE alcohol IS NOT NULL AND density IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN density IS NOT NULL THEN alcohol END) * stddev_samp(CASE WHEN alcohol IS NOT NULL THEN density END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(alcohol, density) / (stddev_samp(CASE WHEN density IS NOT NULL THEN alcohol END) * stddev_samp(CASE WHEN alcohol IS NOT NULL THEN density END)))) END AS r, count(*) FILTER (WHERE alcohol IS NOT NULL AND density IS NOT NULL) AS n_pairs FROM wine_samples
UNION ALL
SELECT 'alcohol' AS feature_a, 'ph' AS feature_b, CASE WHEN count(*) FILTER (WHERE alcohol IS NOT NULL AND ph IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN ph IS NOT NULL THEN alcohol END) * stddev_samp(CASE WHEN alcohol IS NOT NULL THEN ph END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(alcohol, ph) / (stddev_samp(CASE WHEN ph IS NOT NULL THEN alcohol END) * stddev_samp(CASE WHEN alcohol IS NOT NULL THEN ph END)))) END AS r, count(*) FILTER (WHERE alcohol IS NOT NULL AND ph IS NOT NULL) AS n_pairs FROM wine_samples
UNION ALL
SELECT 'alcohol' AS feature_a, 'sulphates' AS feature_b, CASE WHEN count(*) FILTER (WHERE alcohol IS NOT NULL AND sulphates IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN sulphates IS NOT NULL THEN alcohol END) * stddev_samp(CASE WHEN alcohol IS NOT NULL THEN sulphates END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(alcohol, sulphates) / (stddev_samp(CASE WHEN sulphates IS NOT NULL THEN alcohol END) * stddev_samp(CASE WHEN alcohol IS NOT NULL THEN sulphates END)))) END AS r, count(*) FILTER (WHERE alcohol IS NOT NULL AND sulphates IS NOT NULL) AS n_pairs FROM wine_samples
UNION ALL
SELECT 'alcohol' AS feature_a, 'alcohol' AS feature_b, CASE WHEN (CASE WHEN count(*) FILTER (WHERE alcohol IS NOT NULL AND alcohol IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN alcohol IS NOT NULL THEN alcohol END) * stddev_samp(CASE WHEN alcohol IS NOT NULL THEN alcohol END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(alcohol, alcohol) / (stddev_samp(CASE WHEN alcohol IS NOT NULL THEN alcohol END) * stddev_samp(CASE WHEN alcohol IS NOT NULL THEN alcohol END)))) END) IS NOT NULL THEN 1.0 END AS r, count(*) FILTER (WHERE alcohol IS NOT NULL AND alcohol IS NOT NULL) AS n_pairs FROM wine_samples
