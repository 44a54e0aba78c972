-- Every tile tried at every place of the board, against all other tiles of its layout.
WITH t AS (SELECT DISTINCT layout_id, tile, x, y, w, h FROM tile_layouts),
n AS (SELECT *, row_number() OVER () AS id FROM t),
whole AS (SELECT layout_id FROM n GROUP BY layout_id HAVING sum(w * h) = 100),
bad AS (SELECT a.id, a.layout_id, b.id AS other FROM n a JOIN n b ON a.layout_id = b.layout_id AND a.id < b.id
        AND a.x < b.x + b.w AND b.x < a.x + a.w AND a.y < b.y + b.h AND b.y < a.y + a.h
        UNION ALL SELECT id, layout_id, id FROM n WHERE x < 0 OR y < 0 OR x + w > 10 OR y + h > 10),
loose AS (SELECT n.* FROM n JOIN whole USING (layout_id) WHERE NOT EXISTS (SELECT 1 FROM bad WHERE bad.layout_id = n.layout_id AND bad.id <> n.id AND bad.other <> n.id)),
tried AS (SELECT l.*, px.v AS to_x, py.v AS to_y FROM loose l, range(0, 10) px(v), range(0, 10) py(v) WHERE px.v + w <= 10 AND py.v + h <= 10 AND (px.v <> x OR py.v <> y))
SELECT layout_id, tile, x AS from_x, y AS from_y, CAST(to_x AS INTEGER) AS to_x, CAST(to_y AS INTEGER) AS to_y FROM tried
WHERE NOT EXISTS (SELECT 1 FROM n WHERE n.layout_id = tried.layout_id AND n.id <> tried.id
                  AND n.x < to_x + tried.w AND to_x < n.x + n.w AND n.y < to_y + tried.h AND to_y < n.y + n.h)
