"""Numbered lines across file splits, byte-order marks and web addresses (file: URLs)."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tablecraft.sources.lines import read_numbered_lines, read_url_lines
from tablecraft.sources.sinks import _under_header, write_named_text


def _write(folder, name, lines, bom=False):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(("﻿" if bom else "") + "\n".join(lines))
    return path


def test_numbers_are_consecutive_over_many_splits(spark, scratch):
    lines = [f"row {i}," + "x" * (i % 50) for i in range(20000)] + ["", "after empty"]
    a = _write(scratch, "a.csv", ["header"] + lines, bom=True)
    b = _write(scratch, "b.csv", ["other"] + lines[:50])
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        df = read_numbered_lines(spark, [f"file:{a}", f"file:{b}"])
        got = {(r["source"], r["line_no"]): r["line"] for r in df.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got[("a.csv", 1)] == "﻿header"
    assert [got[("a.csv", i + 2)] for i in range(len(lines))] == lines
    assert len([k for k in got if k[0] == "a.csv"]) == len(lines) + 1
    assert got[("b.csv", 1)] == "other" and len([k for k in got if k[0] == "b.csv"]) == 51


def test_web_addresses_give_the_same_lines(spark, scratch):
    a = _write(scratch, "a.csv", ["h", "1", "", "2"], bom=True)
    df = read_url_lines(spark, [f"file://{a}"])
    assert sorted(tuple(r) for r in df.collect()) == [("a.csv", 1, "﻿h"), ("a.csv", 2, "1"), ("a.csv", 3, ""), ("a.csv", 4, "2")]


def test_missing_address_fails_the_job(spark, scratch):
    with pytest.raises(RuntimeError, match="missing.csv"):
        read_url_lines(spark, [f"file://{scratch}/missing.csv"])


def test_a_named_file_starts_with_its_header_and_sorts_nothing(spark, scratch):
    lines = spark.range(5000).repartition(7).select(F.when(F.col("id") % 10 > 0, F.concat(F.lit("line "), "id")).otherwise("").alias("line"))
    write_named_text(lines, f"{scratch}/out.csv", header="line")
    with open(f"{scratch}/out.csv") as f:
        first, *rest = f.read().splitlines()
    assert first == "line" and sorted(rest) == sorted(f"line {i}" for i in range(5000) if i % 10)
    write_named_text(lines.where("false"), f"{scratch}/none.csv", header="line")
    with open(f"{scratch}/none.csv") as f:
        assert f.read() == "line\n"
    plan = _under_header(lines.withColumnRenamed("line", "value"), "line")._jdf.queryExecution().executedPlan().toString()
    assert "Sort" not in plan
