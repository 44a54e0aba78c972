"""The segment join against comparing every pair of lines."""

import random

from pyspark.sql import functions as F

from tablecraft.llm.line_dedup import _met_leaders, dedup_lines, near_lines
from tests.llm.conftest import ODD_TEXTS, prose


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def edited(rng, line, edits):
    for _ in range(edits):
        at = rng.randrange(len(line))
        line = rng.choice([line[:at] + rng.choice("abé漢𝒳") + line[at:], line[:at] + line[at + 1:], line[:at] + rng.choice("xyzü") + line[at + 1:]])
    return line


def test_near_lines_finds_every_pair(spark):
    rng = random.Random(5)
    lines = {edited(rng, prose(base, 4)[:rng.choice([12, 21, 22, 23])], rng.randrange(4)) for base in range(12) for _ in range(12)}
    table = spark.createDataFrame([(x,) for x in sorted(lines)], "line string").withColumn("id", F.xxhash64("line"))
    text = {r["id"]: r["line"] for r in table.collect()}
    for edits in (1, 2, 3):
        got = {frozenset((text[r["a"]], text[r["b"]])) for r in near_lines(table, edits).collect()}
        assert got == {frozenset((a, b)) for a in lines for b in lines if a < b and distance(a, b) <= edits}


def test_short_lines_go_as_exact_repeats_of_three_words(spark):
    short = "All rights reserved.\nRead more\n- - - -\n* one - two\n版权所有翻印必究\n}"
    rows = [(1, short), (2, f"{short}\nall rights reserved!\nALL RIGHTS RESERVED.")]
    out = {r["doc_id"]: r["text"] for r in dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert out == {1: short, 2: "Read more\n- - - -\n* one - two\n}\nall rights reserved!"}


def test_longer_lines_may_differ_by_a_tenth(spark):
    rows, near = [], set()
    for n in [59, 60, 99, 100, 119, 120, 133, 134, 299, 300]:
        for edits in (n // 10 - 1, n // 10, n // 10 + 2):
            for kept in (15, 15 + edits):  # characters put in, or in place of others
                at = len(rows)
                line = prose(100 + at, 80)[:n - 1] + "."
                other = line[:15] + "#" * edits + line[kept:]
                rows += [(at, line), (at + 1, other)]
                if distance(line, other) <= len(other) // 10:
                    near.add(at + 1)
    out = dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).where("n_dropped_lines > 0").collect()
    assert {r["doc_id"] for r in out} == near


def test_first_line_stays_and_short_lines_are_left_alone(spark):
    long, other = prose(3, 12), prose(4, 12)
    rows = [(1, f"{long}\nshort\n{other}"), (2, f"short\n {long.upper()}\nnew text that stands only here, in this one place"), (3, long[:20] + "x" + long[20:]), (None, long), (4, None)]
    out = {r["doc_id"]: (r["text"], r["n_dropped_lines"]) for r in dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert out == {1: (rows[0][1], 0), 2: ("short\nnew text that stands only here, in this one place", 1), 3: ("", 1), None: (long, 0), 4: (None, 0)}


def test_odd_and_missing_documents(odd_docs, no_docs):
    out = {r["doc_id"]: r for r in dedup_lines(odd_docs).collect()}
    assert len(out) == len(ODD_TEXTS) and out[7]["text"] == "" and out[8]["text"] == ODD_TEXTS[8] and out[3]["score"] == "mine"
    assert dedup_lines(no_docs).count() == 0


def test_rows_that_share_a_key_lose_only_their_own_repeats(spark):
    here, there = prose(21, 12), prose(22, 12)
    rows = [(1, here), (2, f"{there}\n\t{here}\r"), (2, f"new words that stand only here\n{prose(23, 12)}"), (3, prose(24, 12)), (3, prose(24, 12)), (4, f"All rights reserved.\r\n\tAll rights reserved.")]
    out = sorted((r["doc_id"], r["text"]) for r in dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert out == sorted([rows[0], (2, there), *rows[2:5], (4, "All rights reserved.\r")])


def test_lines_meet_earlier_leaders_of_like_length_and_are_sent_once(spark):
    held = spark.createDataFrame([(i, i, n, c, 1, run) for i, n, c, run in [(1, 100, 5, 7), (2, 105, 6, 7), (3, 120, 7, 7), (4, 100, 5, 8), (5, 104, 5, 7)]], "id long, first long, n int, class int, n_runs int, run long")
    leaders = held.groupBy("run", "class").agg(F.min(F.struct("first", "id", "n")).alias("leader"))
    met = _met_leaders(held, leaders, 10)
    assert sorted((r["id"], r["leader"]["id"]) for r in met.collect()) == [(2, 1), (5, 1), (5, 2)]
    assert "Generate" not in met._jdf.queryExecution().executedPlan().toString()
