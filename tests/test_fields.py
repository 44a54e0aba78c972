"""Field splitting, cleaning and the drug pattern."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablecraft.functions.fields import clean_fields, split_fields
from tablecraft.operators.records import DRUGS

CASES = [
    ("red, green,blue", ["red", "green", "blue"]),
    ('7,"dark red",x', ["7", "dark red", "x"]),
    ('7,",a,,b",x', ["7", ";a;;b", "x"]),
    ('k, "r,g,b",x', ["k", "r;g;b", "x"]),
    ('a,"b,c', ["a", '"b,c']),
    ('"a""b",c', ['a""b', "c"]),
    ("a,,", ["a", "", ""]),
    ("", [""]),
]


def test_split_and_clean_cases(spark):
    df = spark.createDataFrame([(c,) for c, _ in CASES], "line string")
    got = df.select("line", F.size(split_fields("line")).alias("n"), clean_fields(split_fields("line")).alias("c")).collect()
    by_line = {r["line"]: (r["n"], list(r["c"])) for r in got}
    for line, cleaned in CASES:
        assert by_line[line] == (len(cleaned), cleaned), line


def test_trim_removes_control_characters_but_not_other_spaces(spark):
    df = spark.createDataFrame([("\t x \x01, y",)], "line string")
    assert list(df.select(clean_fields(split_fields("line"))).first()[0]) == ["x", " y"]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet='ab ,"\t', max_size=12), min_size=1, max_size=6))
def test_fields_join_back_to_the_line(spark, parts):
    line = ",".join(parts)
    fields = spark.createDataFrame([(line,)], "line string").select(split_fields("line")).first()[0]
    assert ",".join(fields) == line


def _drug_patterns():
    full = re.compile(r"\A(?:" + DRUGS.pattern + r")\Z")
    guard = re.compile(DRUGS.guard.replace("\\z", "\\Z"))
    fast = re.compile(DRUGS.fast_pattern)
    return full, guard, fast


@settings(max_examples=3000, deadline=None)
@given(st.text(alphabet="aB1, YN\"x", max_size=30), st.lists(st.sampled_from([",Y", ",N", ", N ", ",Y "]), max_size=5))
def test_fast_drug_pattern_agrees_with_the_full_pattern(body, flags):
    line = body + "".join(flags)
    full, guard, fast = _drug_patterns()
    assert bool(full.search(line)) == (bool(guard.search(line)) and bool(fast.search(line)))
