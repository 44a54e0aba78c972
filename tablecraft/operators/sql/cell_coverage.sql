-- Coverage of every board cell of every layout.
WITH t AS (SELECT DISTINCT layout_id, tile, x, y, w, h FROM tile_layouts),
cells AS (SELECT l.layout_id, cx.i AS cx, cy.i AS cy FROM (SELECT DISTINCT layout_id FROM tile_layouts) l, range(0, 10) cx(i), range(0, 10) cy(i)),
c AS (SELECT c.layout_id, CAST(c.cx AS INTEGER) AS cx, CAST(c.cy AS INTEGER) AS cy, count(t.tile) AS n_tiles, min(t.tile) AS t
      FROM cells c LEFT JOIN t ON t.layout_id = c.layout_id AND t.x <= c.cx AND c.cx < t.x + t.w AND t.y <= c.cy AND c.cy < t.y + t.h
      GROUP BY ALL)
SELECT layout_id, cx, cy, CAST(n_tiles AS BIGINT) AS n_tiles, CASE WHEN n_tiles = 1 THEN t END AS owner,
       CAST(greatest(n_tiles - 1, 0) AS BIGINT) AS extra,
       CASE WHEN n_tiles = 0 THEN 'empty' WHEN n_tiles = 1 THEN 'single' ELSE 'overlap' END AS state
FROM c
