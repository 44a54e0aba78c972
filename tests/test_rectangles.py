"""Rectangle overlaps on the known exact tiling of the 10 × 10 board."""

from __future__ import annotations

from tablecraft.operators import rectangles

# An exact tiling: tile(x, y, w, h).
TILING = ("A(4,2,2,2) B(7,7,3,3) C(8,6,2,1) D(2,8,5,2) E(0,6,2,4) F(2,2,2,2) G(8,0,2,6) H(2,6,4,1) I(0,0,2,2) "
          "J(6,4,1,4) K(0,3,2,3) L(2,7,4,1) M(6,2,1,2) N(2,4,3,2) O(7,2,1,5) P(5,4,1,2) Q(0,2,1,1) R(6,0,2,2) "
          "S(1,2,1,1) T(2,0,4,2)")


def _tiles():
    out = []
    for part in TILING.split():
        name, nums = part[0], [int(v) for v in part[2:-1].split(",")]
        out.append((name, *nums))
    return out


def _layouts(spark):
    rows = [(1, *t) for t in _tiles()]
    moved = [(2, *t) if t[0] != "Q" else (2, "Q", 1, 2, 1, 1) for t in _tiles()]  # Q onto S
    rows += moved + [moved[0]]  # and one repeated row
    return spark.createDataFrame(rows, "layout_id bigint, tile string, x int, y int, w int, h int")


def test_exact_tiling_scores_zero_and_moved_tile_three(spark):
    scores = {r["layout_id"]: r["score"] for r in rectangles.layout_scores(_layouts(spark)).collect()}
    assert scores == {1: 0, 2: 3}
    pairs = rectangles.overlaps(_layouts(spark)).collect()
    assert [(r["layout_id"], r["tile_a"], r["tile_b"], r["shared_area"]) for r in pairs] == [(2, "Q", "S", 1)]


def test_cell_coverage_of_exact_tiling(spark):
    cov = rectangles.cell_coverage(_layouts(spark)).where("layout_id = 1").collect()
    assert len(cov) == 100 and all(r["state"] == "single" for r in cov)
    moved = {r["state"] for r in rectangles.cell_coverage(_layouts(spark)).where("layout_id = 2").collect()}
    assert moved == {"single", "empty", "overlap"}


def test_touching_edges_do_not_overlap(spark):
    df = spark.createDataFrame([(1, "A", 0, 0, 2, 2), (1, "B", 2, 0, 2, 2), (1, "C", 0, 2, 2, 2)],
                               "layout_id bigint, tile string, x int, y int, w int, h int")
    assert rectangles.overlaps(df).count() == 0


def test_overlap_plan_is_not_cartesian(spark):
    plan = rectangles.overlaps(_layouts(spark))._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def test_cell_coverage_ships_no_table_to_all_tasks(spark):
    plan = rectangles.cell_coverage(_layouts(spark))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastExchange" not in plan and "Join" not in plan


def test_cells_past_the_board_are_left_out_and_extra_tiles_counted(spark):
    rows = [(1, "A", -1, 8, 2, 4), (1, "B", 0, 9, 1, 1), (1, "B", 0, 9, 1, 1), (1, "C", 0, 9, 12, 1), (1, "D", 3, 3, 0, 2)]
    cov = rectangles.cell_coverage(spark.createDataFrame(rows, "layout_id bigint, tile string, x int, y int, w int, h int")).collect()
    got = {(r["cx"], r["cy"]): (r["n_tiles"], r["owner"], r["extra"]) for r in cov}
    expected = {(0, 8): (1, "A", 0), (0, 9): (3, None, 2), **{(x, 9): (1, "C", 0) for x in range(1, 10)}}
    assert len(cov) == 100 and got == {(x, y): expected.get((x, y), (0, None, 0)) for x in range(10) for y in range(10)}
