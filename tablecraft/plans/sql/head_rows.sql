-- The six samples with the smallest ids.
SELECT CAST(row_number() OVER (ORDER BY sample_id) AS INTEGER) AS rank, * FROM wine_samples ORDER BY sample_id LIMIT 6
