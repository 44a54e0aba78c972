"""Plan checks: the drug lookup broadcasts, scans prune columns, and no batch plan runs
Python per row."""

from __future__ import annotations

from tablecraft.plans import consolidation, goals, readings


def _plan(df) -> str:
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)


def test_strict_consolidation_broadcasts_drugs_and_stays_in_the_jvm(spark, data_root):
    d = f"{data_root}/sf0.001"
    df = consolidation.consolidate_strict(*[spark.read.parquet(f"{d}/{t}.parquet") for t in ("drug_lines", "physician_lines", "prescription_lines")])
    plan = _plan(df)
    assert "BroadcastHashJoin" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_time_range_reaches_the_scan(spark, data_root):
    df = readings.readings_in_range_job(spark, f"{data_root}/sf0.001")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(ts), GreaterThanOrEqual(ts" in plan


def test_goal_scan_reads_only_needed_columns(spark, data_root):
    df = goals.top_scorers_job(spark, f"{data_root}/sf0.001")
    plan = _plan(df)
    assert "ReadSchema: struct<event_id:bigint,competition:string,season:string,team:string,scoring_team:string,scorer:string>" in plan
