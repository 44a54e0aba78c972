"""Overlap, scoring and coverage of rectangle layouts on an integer grid.

A tile covers the unit cells ``[x, x+w) × [y, y+h)``. Tiles overlap only within a layout,
which is one board of a few tiles, so one shuffle gathers each layout. Its tiles are sorted
by their left edge, and each is compared with those that begin before it ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BOARD = 10  # cells per side of the board


def unique_tiles(layouts: DataFrame) -> DataFrame:
    """Identical rows count once."""
    return layouts.select("layout_id", "tile", "x", "y", "w", "h").distinct()


def overlaps(layouts: DataFrame) -> DataFrame:
    """Every pair of overlapping tiles in a layout, ``tile_a < tile_b``, with the shared
    area and both tiles' areas."""
    tile = F.struct("x", (F.col("x") + F.col("w")).alias("x_end"), "y", (F.col("y") + F.col("h")).alias("y_end"), "tile", (F.col("w").cast("bigint") * F.col("h")).alias("area"))
    swept = layouts.groupBy("layout_id").agg(F.sort_array(F.collect_set(tile)).alias("tiles")).select("layout_id", "tiles", F.posexplode("tiles").alias("at", "a"))
    a = F.col("a")
    later = F.filter(F.slice("tiles", F.col("at") + 2, F.size("tiles")), lambda b: (b["x"] < a["x_end"]) & (b["y"] < a["y_end"]) & (a["y"] < b["y_end"]) & (b["tile"] != a["tile"]))
    pairs = swept.select("layout_id", "a", F.explode(later).alias("b"))
    # Tiles are sorted by x, so the shared part begins where the later one does.
    shared = (F.least("a.x_end", "b.x_end") - F.col("b.x")).cast("bigint") * (F.least("a.y_end", "b.y_end") - F.greatest("a.y", "b.y"))
    first = F.col("a.tile") < F.col("b.tile")
    ends = lambda field: (F.when(first, F.col(f"a.{field}")).otherwise(F.col(f"b.{field}")), F.when(first, F.col(f"b.{field}")).otherwise(F.col(f"a.{field}")))
    (tile_a, tile_b), (area_a, area_b) = ends("tile"), ends("area")
    return pairs.where("a.x_end > a.x and b.x_end > b.x and a.y_end > a.y and b.y_end > b.y").select(
        "layout_id", tile_a.alias("tile_a"), tile_b.alias("tile_b"), shared.alias("shared_area"), area_a.alias("area_a"), area_b.alias("area_b"))


def layout_scores(layouts: DataFrame) -> DataFrame:
    """Per layout: distinct tiles, overlapping pairs and the conflict score (0 = none)."""
    pairs = overlaps(layouts).groupBy("layout_id").agg(
        F.count(F.lit(1)).alias("overlap_pairs"),
        F.sum(F.col("shared_area") * (F.col("area_a") + F.col("area_b"))).alias("_s"))
    tiles = layouts.groupBy("layout_id").agg(F.count_distinct("tile").alias("n_tiles"))
    j = tiles.join(pairs, "layout_id", "left")
    n_pairs = F.coalesce("overlap_pairs", F.lit(0)).cast("bigint")
    return j.select("layout_id", "n_tiles", n_pairs.alias("overlap_pairs"),
                    (F.coalesce("_s", F.lit(0)) + n_pairs).cast("bigint").alias("score"))


def cell_coverage(layouts: DataFrame, board: int = BOARD) -> DataFrame:
    """Every board cell of every layout: how many tiles cover it, its single owner, the
    extra tiles piled on it, and ``empty``, ``single`` or ``overlap``."""
    tile = F.struct("tile", "x", "y", "w", "h")
    boards = layouts.groupBy("layout_id").agg(F.collect_set(tile).alias("tiles"))
    grid = F.array(*[F.struct(F.lit(cx).alias("cx"), F.lit(cy).alias("cy")) for cx in range(board) for cy in range(board)])
    cx, cy = F.col("cx"), F.col("cy")
    covering = F.filter("tiles", lambda t: (t["x"] <= cx) & (cx < t["x"] + t["w"]) & (t["y"] <= cy) & (cy < t["y"] + t["h"]))
    cells = boards.select("layout_id", "tiles", F.inline(grid)).select("layout_id", "cx", "cy", covering.alias("on"))
    n = F.size("on").cast("bigint")
    return cells.select(
        "layout_id", "cx", "cy", n.alias("n_tiles"),
        F.when(n == 1, F.get("on", F.lit(0))["tile"]).alias("owner"),
        F.greatest(n - 1, F.lit(0)).alias("extra"),
        F.when(n == 0, "empty").when(n == 1, "single").otherwise("overlap").alias("state"),
    )


def best_and_worst(scores: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` lowest and ``k`` highest scores, ties to the smaller layout id.

    Each list is a top-k (a bounded heap per task, then a merge of ``k`` rows per task).
    """
    best = scores.orderBy(F.asc("score"), F.asc("layout_id")).limit(k)
    worst = scores.orderBy(F.desc("score"), F.asc("layout_id")).limit(k)

    def number(df: DataFrame, name: str, order) -> DataFrame:
        from pyspark.sql import Window
        w = Window.orderBy(*order)
        return df.select(F.lit(name).alias("list"), F.row_number().over(w).cast("int").alias("position"), "layout_id", "score")

    return (number(best, "best", [F.asc("score"), F.asc("layout_id")])
            .unionByName(number(worst, "worst", [F.desc("score"), F.asc("layout_id")])))


def repairs(layouts: DataFrame, board: int = BOARD) -> DataFrame:
    """Single moves that make a layout cover every board cell exactly once.

    If the other tiles leave a gap of a tile's own size, the gap's centre of mass follows from
    theirs: the board's sum of cell centres less what they cover. That gives each tile one
    place to try, and the moved layout is then tested: all tiles on the board, their areas
    filling it, no two overlapping. One shuffle gathers the few tiles of each layout.
    """
    tile = F.struct("tile", *[F.col(c).cast("int").alias(c) for c in ("x", "y", "w", "h")])
    whole = unique_tiles(layouts).groupBy("layout_id").agg(F.sort_array(F.collect_list(tile)).alias("tiles"))
    total = lambda value: F.aggregate("tiles", F.lit(0).cast("long"), lambda s, t: s + value(t))
    area = lambda t: (t["w"] * t["h"]).cast("long")
    # Twice the sum of cell centres along one side, which stays a whole number.
    moment = lambda at, size: lambda t: area(t) * (2 * t[at] + t[size])
    full = whole.where(total(area) == board ** 2).select(
        "layout_id", "tiles", total(moment("x", "w")).alias("mx"), total(moment("y", "h")).alias("my"), F.posexplode("tiles").alias("at", "t"))
    t = F.col("t")
    place = lambda m, at, size: (F.lit(board ** 3) - F.col(m) + moment(at, size)(t)) / area(t) - t[size]
    tried = full.select("layout_id", "tiles", "at", "t", (place("mx", "x", "w") / 2).alias("px"), (place("my", "y", "h") / 2).alias("py"))
    tried = tried.where("px = floor(px) and py = floor(py) and (px != t.x or py != t.y)").withColumns({"to_x": F.col("px").cast("int"), "to_y": F.col("py").cast("int")})
    moved = F.transform("tiles", lambda o, i: F.when(i == F.col("at"), F.struct(t["tile"].alias("tile"), F.col("to_x").alias("x"), F.col("to_y").alias("y"), t["w"].alias("w"), t["h"].alias("h"))).otherwise(o))
    inside = lambda o: (o["x"] >= 0) & (o["y"] >= 0) & (o["x"] + o["w"] <= board) & (o["y"] + o["h"] <= board)
    meet = lambda a, b: (a["x"] < b["x"] + b["w"]) & (b["x"] < a["x"] + a["w"]) & (a["y"] < b["y"] + b["h"]) & (b["y"] < a["y"] + a["h"])
    # Every tile meets itself, so a layout without overlaps has as many meetings as tiles.
    meetings = F.aggregate("moved", F.lit(0), lambda s, a: s + F.size(F.filter("moved", lambda b: meet(a, b))))
    exact = tried.withColumn("moved", moved).where(F.forall("moved", inside)).where(meetings == F.size("moved"))
    return exact.select("layout_id", "t.tile", F.col("t.x").alias("from_x"), F.col("t.y").alias("from_y"), "to_x", "to_y")
