"""Profiling jobs: the consolidation inputs, the goal log, readings and samples.

``input_profile_report`` is the whole job over the three consolidation inputs: line
counts, rejects, key repeats, institutions and orphan keys, as one long report table,
with the orphan key list written beside it.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.functions.fields import clean_field, field_at, split_fields
from tablecraft.operators import profile
from tablecraft.operators.records import DRUGS, PHYSICIANS, PRESCRIPTIONS, RecordSpec, ingest, tag_lines
from tablecraft.plans.consolidation import DRUG_KEY, individuals
from tablecraft.plans.stages import StageTables
from tablecraft.session import new_run_dir, read_table

PROJECT_TABLES = ["drug_lines", "physician_lines", "prescription_lines", "goal_events", "match_schedule",
                  "readings", "wine_samples", "tile_layouts"]
GOAL_CATEGORIES = ["venue", "set_piece", "body_part", "zone", "side", "scoring_team"]
WINE_MEASURES = ["fixed_acidity", "volatile_acidity", "citric_acid", "residual_sugar", "chlorides",
                 "free_sulfur_dioxide", "total_sulfur_dioxide", "density", "ph", "sulphates", "alcohol"]
WINE_NUMERIC = WINE_MEASURES + ["quality"]


def table_shape_job(spark: SparkSession, folder: str) -> DataFrame:
    return profile.table_shape({t: read_table(spark, folder, t) for t in PROJECT_TABLES})


def null_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return profile.null_profile(read_table(spark, folder, "goal_events"), "goal_events").unionByName(
        profile.null_profile(read_table(spark, folder, "readings"), "readings"))


def frequency_table_job(spark: SparkSession, folder: str) -> DataFrame:
    return profile.frequency_table(read_table(spark, folder, "goal_events"), GOAL_CATEGORIES)


def count_distinct_job(spark: SparkSession, folder: str) -> DataFrame:
    return profile.count_distinct(read_table(spark, folder, "goal_events"))


def key_text(spec: RecordSpec) -> list:
    """Cleaned key fields of a record spec as text columns."""
    return [clean_field(field_at(F.col("fields"), f.position)).alias(f"k{i}") for i, f in enumerate(spec.key_fields)]


def _valid_keys(lines: DataFrame, spec: RecordSpec) -> DataFrame:
    tagged = tag_lines(lines, spec)
    return tagged.where("valid").select(*key_text(spec))


def key_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    phys = _valid_keys(read_table(spark, folder, "physician_lines"), PHYSICIANS)
    rx = _valid_keys(read_table(spark, folder, "prescription_lines"), PRESCRIPTIONS)
    parts = [
        profile.key_profile(phys, ["k0"], "physicians"),
        profile.key_profile(rx, ["k0", "k1", "k2"], "prescriptions"),
        profile.key_profile(read_table(spark, folder, "goal_events"), ["event_id"], "goal_events"),
        profile.key_profile(read_table(spark, folder, "readings"), ["station", "ts"], "readings"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def filter_loss_job(spark: SparkSession, folder: str) -> DataFrame:
    accepted = ingest(read_table(spark, folder, "prescription_lines"), PRESCRIPTIONS).accepted
    first = F.col("first_name")
    return profile.filter_loss(accepted, first.isNotNull() & (F.length(first) > 0))


def _orphans(spark: SparkSession, folder: str) -> DataFrame:
    drugs = ingest(read_table(spark, folder, "drug_lines"), DRUGS).accepted
    phys = ingest(read_table(spark, folder, "physician_lines"), PHYSICIANS).accepted
    rx = individuals(ingest(read_table(spark, folder, "prescription_lines"), PRESCRIPTIONS).accepted)
    o_phys = profile.orphans(rx, phys, ["npi"]).select(
        F.lit("physician").alias("kind"), F.format_string("%010d", "npi").alias("key_label"), "n_rows")
    o_drug = profile.orphans(rx, drugs, DRUG_KEY).select(
        F.lit("drug").alias("kind"), F.concat_ws(",", *DRUG_KEY).alias("key_label"), "n_rows")
    return o_phys.unionByName(o_drug)


def orphan_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    return _orphans(spark, folder)


def keys_contained_job(spark: SparkSession, folder: str) -> DataFrame:
    drugs = ingest(read_table(spark, folder, "drug_lines"), DRUGS).accepted
    rx = ingest(read_table(spark, folder, "prescription_lines"), PRESCRIPTIONS).accepted
    return profile.keys_contained(rx, drugs, DRUG_KEY)


def length_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Lengths of the cleaned prescription key fields on lines of exactly 21 fields."""
    lines = read_table(spark, folder, "prescription_lines").where(F.col("line_no") != 1)
    fields = split_fields(F.col("line"), PRESCRIPTIONS.sep)
    wide = lines.select(fields.alias("f")).where(F.size("f") == PRESCRIPTIONS.n_fields)
    named = {"npi": 1, "first_name": 3, "drug_name": 8, "generic_name": 9, "bene_count": 10}
    return profile.text_lengths(wide, {n: clean_field(field_at(F.col("f"), p)) for n, p in named.items()}).select(
        "field_name", F.col("length").cast("int"), "n")


def summary_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    return profile.summary_stats(read_table(spark, folder, "wine_samples"), WINE_NUMERIC)


def summary_stats_approx_job(spark: SparkSession, folder: str) -> DataFrame:
    return profile.summary_stats_approx(read_table(spark, folder, "wine_samples"), WINE_NUMERIC)


def head_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    return profile.head_rows(read_table(spark, folder, "wine_samples"), "sample_id", 6)


def input_profile(spark: SparkSession, drug_lines: DataFrame, physician_lines: DataFrame, prescription_lines: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The rejected lines, the orphan key list and the long report ``(table_name, check, value)``."""
    rows = []
    ingested = {}
    for table, lines, spec in (("drug_lines", drug_lines, DRUGS), ("physician_lines", physician_lines, PHYSICIANS),
                               ("prescription_lines", prescription_lines, PRESCRIPTIONS)):
        ing = ingest(lines, spec)
        ing.tagged.persist(StorageLevel.MEMORY_AND_DISK)
        ingested[table] = ing
        counts = ing.tagged.agg(F.count(F.lit(1)).alias("lines"), F.count_if(~F.col("valid")).alias("rejected_lines"),
                                F.count_if("valid").alias("valid_lines"))
        keys = ing.tagged.where("valid").select(*key_text(spec)).groupBy(*[f"k{i}" for i in range(len(spec.key))]).agg(
            F.count(F.lit(1)).alias("_n")).agg(F.count(F.lit(1)).alias("distinct_keys"), F.count_if(F.col("_n") > 1).alias("repeated_keys"))
        both = counts.unionByName(keys, allowMissingColumns=True)
        per = both.agg(*[F.max(c).alias(c) for c in ("lines", "rejected_lines", "valid_lines", "distinct_keys", "repeated_keys")])
        per = per.select(F.lit(table).alias("table_name"), "lines", "rejected_lines", "valid_lines",
                         (F.col("valid_lines") - F.col("distinct_keys")).alias("key_surplus"), "repeated_keys")
        rows.append(per.unpivot(["table_name"], ["lines", "rejected_lines", "valid_lines", "key_surplus", "repeated_keys"], "check", "value"))
    rx = ingested["prescription_lines"].accepted
    first = F.col("first_name")
    inst = rx.agg(F.count_if(first.isNull() | (F.length(first) == 0)).alias("value")).select(
        F.lit("prescription_lines").alias("table_name"), F.lit("institution_rows").alias("check"), "value")
    indiv = individuals(rx)
    o_phys = profile.orphans(indiv, ingested["physician_lines"].accepted, ["npi"])
    o_drug = profile.orphans(indiv, ingested["drug_lines"].accepted, DRUG_KEY)
    orphan_list = o_phys.select(F.lit("physician").alias("kind"), F.format_string("%010d", "npi").alias("key_label"), "n_rows").unionByName(
        o_drug.select(F.lit("drug").alias("kind"), F.concat_ws(",", *DRUG_KEY).alias("key_label"), "n_rows"))
    orph = orphan_list.groupBy("kind").agg(F.count(F.lit(1)).alias("value"))
    orph_rows = [orph.where(F.col("kind") == k).select(F.lit("prescription_lines").alias("table_name"), F.lit(c).alias("check"), "value")
                 for k, c in (("physician", "orphan_npi"), ("drug", "orphan_drug_keys"))]
    report = rows[0]
    for r in rows[1:] + [inst]:
        report = report.unionByName(r)
    for kind_rows, check in zip(orph_rows, ("orphan_npi", "orphan_drug_keys")):
        # A kind without orphans still reports a zero.
        zero = spark.createDataFrame([("prescription_lines", check, 0)], "table_name string, check string, value bigint")
        report = report.unionByName(zero.unionByName(kind_rows).groupBy("table_name", "check").agg(F.sum("value").alias("value")))
    rejected = reduce(DataFrame.unionByName, [ing.rejected for ing in ingested.values()])
    return rejected, orphan_list, report.select("table_name", "check", F.col("value").cast("bigint"))


def run_input_profile(spark: SparkSession, folder: str, stages: StageTables) -> DataFrame:
    """Writes the rejected lines, the orphan keys and the report, and returns the report."""
    rejected, orphan_list, report = input_profile(spark, *[read_table(spark, folder, t) for t in ("drug_lines", "physician_lines", "prescription_lines")])
    stages.write("rejected_lines", lambda: rejected)
    stages.write("orphan_keys", lambda: orphan_list)
    return stages.write("input_profile_report", lambda: report)


def input_profile_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_input_profile(spark, folder, StageTables(spark, new_run_dir(spark, "input_profile_report")))
