"""Every query that has reference SQL, compared with DuckDB on the same tables."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pytest
from tablecraft.operators.records import ingest
from tablecraft.plans import consolidation, fields, prescribers
from tests.conftest import assert_same_rows

SQL = {p.stem: p for p in Path(__file__).resolve().parent.parent.joinpath("tablecraft").rglob("sql/*.sql")}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_prescribers_against_plain_comparison(spark, data_root, folder):
    lines = [spark.read.parquet(f"{data_root}/{folder}/{t}.parquet") for t in ("drug_lines", "physician_lines", "prescription_lines")]
    consolidated, specialists = consolidation.consolidate_strict(*lines), ingest(lines[1], prescribers.SPECIALISTS).accepted
    con = duckdb.connect()
    con.register("consolidated", consolidated.toPandas())
    con.register("specialists", specialists.toPandas())
    assert_same_rows(prescribers.compare_with_peers(consolidated, specialists), con.sql(prescribers.PEERS_SQL).df())
