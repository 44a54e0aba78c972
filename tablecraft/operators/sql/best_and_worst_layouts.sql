-- Ten lowest and ten highest scores.
WITH t AS (SELECT DISTINCT layout_id, tile, x, y, w, h FROM tile_layouts),
o AS (SELECT a.layout_id, a.tile AS tile_a, b.tile AS tile_b,
             CAST((least(a.x + a.w, b.x + b.w) - greatest(a.x, b.x)) * (least(a.y + a.h, b.y + b.h) - greatest(a.y, b.y)) AS BIGINT) AS shared_area,
             CAST(a.w * a.h AS BIGINT) AS area_a, CAST(b.w * b.h AS BIGINT) AS area_b
      FROM t a JOIN t b ON a.layout_id = b.layout_id AND a.tile < b.tile
       AND a.x < b.x + b.w AND b.x < a.x + a.w AND a.y < b.y + b.h AND b.y < a.y + a.h),
sc AS (SELECT l.layout_id, l.n_tiles, CAST(coalesce(p.n, 0) AS BIGINT) AS overlap_pairs, CAST(coalesce(p.s, 0) + coalesce(p.n, 0) AS BIGINT) AS score
       FROM (SELECT layout_id, count(DISTINCT tile) AS n_tiles FROM tile_layouts GROUP BY layout_id) l
       LEFT JOIN (SELECT layout_id, count(*) AS n, sum(shared_area * (area_a + area_b)) AS s FROM o GROUP BY layout_id) p USING (layout_id))
SELECT 'best' AS list, CAST(r AS INTEGER) AS position, layout_id, score FROM
  (SELECT *, row_number() OVER (ORDER BY score, layout_id) AS r FROM sc) WHERE r <= 10
UNION ALL
SELECT 'worst', CAST(r AS INTEGER), layout_id, score FROM
  (SELECT *, row_number() OVER (ORDER BY score DESC, layout_id) AS r FROM sc) WHERE r <= 10
