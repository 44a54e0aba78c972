-- Overlapping tile pairs by the four strict inequalities.
WITH t AS (SELECT DISTINCT layout_id, tile, x, y, w, h FROM tile_layouts),
o AS (SELECT a.layout_id, a.tile AS tile_a, b.tile AS tile_b,
             CAST((least(a.x + a.w, b.x + b.w) - greatest(a.x, b.x)) * (least(a.y + a.h, b.y + b.h) - greatest(a.y, b.y)) AS BIGINT) AS shared_area,
             CAST(a.w * a.h AS BIGINT) AS area_a, CAST(b.w * b.h AS BIGINT) AS area_b
      FROM t a JOIN t b ON a.layout_id = b.layout_id AND a.tile < b.tile
       AND a.x < b.x + b.w AND b.x < a.x + a.w AND a.y < b.y + b.h AND b.y < a.y + a.h)
SELECT * FROM o
