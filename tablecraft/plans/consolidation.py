"""Consolidation of the drug, physician and prescription files into one table.

Strict mode validates every numbered line against its record spec, removes every row of a
repeated drug or prescription key, keeps the first line of a repeated physician NPI, drops
institutions (prescriptions with an empty first name), and joins twice: to the drug list
on (name, generic) and to physicians on NPI.

Plan shape: each input is parsed in one narrow pass (split, validate, extract, clean);
the only shuffles are the three key aggregations, each with a map-side partial step, and
the NPI join. The drug list is broadcast after its size is checked; physicians join by
a shuffle on NPI that adaptive execution may turn into a broadcast or split when skewed.
"""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.functions.fields import composite_key
from tablecraft.operators.joins import DEFAULT_BROADCAST_ROWS, broadcast_if_small, lookup_join
from tablecraft.operators.records import DRUGS, PHYSICIANS, PRESCRIPTIONS, Ingested, ingest
from tablecraft.sources.delimited import read_delimited
from tablecraft.sources.lines import check_text_inputs, read_text_inputs
from tablecraft.sources.sinks import source_file_name, write_csv, write_named_text, write_named_texts

LOG = logging.getLogger("tablecraft.consolidation")

OUTPUT_COLUMNS = [
    "npi",
    "drug_simple_name",
    "drug_generic_name",
    "bene_count",
    "total_claim_count",
    "medical_school",
    "drug_opioid_flag",
    "drug_long_acting_opioid_flag",
    "drug_antibiotic_flag",
    "drug_antipsychotic_flag",
]
DRUG_KEY = ["drug_simple_name", "drug_generic_name"]


def individuals(prescriptions: DataFrame, blank_is_missing: bool = True) -> DataFrame:
    """Prescriptions of people: a first name that is present (and, strictly, not blank)."""
    c = F.col("first_name")
    keep = c.isNotNull() & (F.length(c) > 0) if blank_is_missing else c.isNotNull()
    return prescriptions.where(keep)


def join_consolidated(prescriptions: DataFrame, physicians: DataFrame, drugs: DataFrame,
                      max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Joins individual prescriptions to drugs (checked broadcast) and then to physicians."""
    with_drug = lookup_join(prescriptions, drugs, DRUG_KEY, "inner", max_broadcast_rows)
    return with_drug.join(physicians, "npi", "inner").select(*OUTPUT_COLUMNS)


@dataclass
class StrictInputs:
    drugs: Ingested
    physicians: Ingested
    prescriptions: Ingested


def ingest_all(drug_lines: DataFrame, physician_lines: DataFrame, prescription_lines: DataFrame, keep_commas: bool = False) -> StrictInputs:
    specs = [replace(s, keep_commas=keep_commas) for s in (DRUGS, PHYSICIANS, PRESCRIPTIONS)]
    return StrictInputs(*map(ingest, (drug_lines, physician_lines, prescription_lines), specs))


def consolidate_strict(drug_lines: DataFrame, physician_lines: DataFrame, prescription_lines: DataFrame,
                       max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """The ten consolidated columns, one row per surviving individual prescription line."""
    ins = ingest_all(drug_lines, physician_lines, prescription_lines)
    return join_consolidated(individuals(ins.prescriptions.accepted), ins.physicians.accepted,
                             ins.drugs.accepted, max_broadcast_rows)


def rejected_lines(drug_lines: DataFrame, physician_lines: DataFrame, prescription_lines: DataFrame) -> DataFrame:
    """Every line of the three inputs that fails its field count or whole-line pattern."""
    ins = ingest_all(drug_lines, physician_lines, prescription_lines)
    return ins.drugs.rejected.unionByName(ins.physicians.rejected).unionByName(ins.prescriptions.rejected)


def duplicate_keys(drug_lines: DataFrame, prescription_lines: DataFrame) -> DataFrame:
    """Repeated-key reports of the drug and prescription inputs."""
    return ingest(drug_lines, DRUGS).repeats.unionByName(ingest(prescription_lines, PRESCRIPTIONS).repeats)


HEADER = ",".join(OUTPUT_COLUMNS)


def to_text_lines(consolidated: DataFrame, quote_commas: bool = False) -> DataFrame:
    """CSV lines of the consolidated rows; a null becomes empty text.

    Values are unquoted, but for those that hold a comma if ``quote_commas`` is set; their
    inner quotes are doubled.
    """
    def value(name: str) -> Column:
        text = F.col(name).cast("string")
        quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
        return F.when(F.contains(text, F.lit(",")), quoted).otherwise(text) if quote_commas else text

    return consolidated.select(composite_key(*[value(c) for c in OUTPUT_COLUMNS]).alias("line"))


def quarantine_rows(ins: StrictInputs) -> DataFrame:
    """Messages of every side file: ``<source>.error`` and ``<source>.dup``."""
    parts = []
    for ing in (ins.drugs, ins.physicians, ins.prescriptions):
        parts.append(ing.rejected.select(F.concat(source_file_name("source"), F.lit(".error")).alias("file_name"),
                                         F.lit("error").alias("kind"), "message"))
        if ing.repeats is not None:
            parts.append(ing.repeats.select(F.concat(source_file_name("source"), F.lit(".dup")).alias("file_name"),
                                            F.lit("dup").alias("kind"), "message"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_quarantine(spark: SparkSession, messages: DataFrame, out_dir: str) -> list[str]:
    """Writes one side file per file name that has messages, all in one job."""
    return write_named_texts(messages, out_dir, "file_name", "message")


@dataclass
class StrictRun:
    result: DataFrame
    audit: DataFrame
    export_path: str
    side_files: list[str]


def run_strict(spark: SparkSession, drug_lines: DataFrame, physician_lines: DataFrame, prescription_lines: DataFrame,
               out_dir: str, export_name: str = "consolidated.csv",
               max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS, keep_commas: bool = False) -> StrictRun:
    """The whole strict job: side files, the named export and an audit of every stage.

    With ``keep_commas``, commas inside quoted fields stay, and exported values that hold one are quoted.

    Parsed lines are persisted once per input because four outputs read them (rejects,
    repeats, counts and the join). The export replaces any earlier file of that name.
    """
    ins = ingest_all(drug_lines, physician_lines, prescription_lines, keep_commas)
    audit: list[tuple[str, int, int]] = []

    def timed(stage: str, fn):
        t0 = time.monotonic()
        n = int(fn())
        ms = int((time.monotonic() - t0) * 1000)
        audit.append((stage, n, ms))
        LOG.info("stage %s: %d rows in %d ms", stage, n, ms)
        return n

    accepted = {}
    for key, ing in (("drug", ins.drugs), ("physician", ins.physicians), ("prescription", ins.prescriptions)):
        ing.tagged.persist(StorageLevel.MEMORY_AND_DISK)
        counts = {}

        def read_and_reject(ing=ing, counts=counts):
            row = ing.tagged.agg(F.count(F.lit(1)), F.count_if(~F.col("valid"))).first()
            counts["rejected"] = row[1]
            return row[0]

        timed(f"{key}_lines_read", read_and_reject)
        shared_ms = audit[-1][2]  # both counts come from one pass and share its time
        audit.append((f"{key}_lines_rejected", int(counts["rejected"]), shared_ms))
        LOG.info("stage %s_lines_rejected: %d rows in %d ms", key, counts["rejected"], shared_ms)
        acc = ing.accepted.persist(StorageLevel.MEMORY_AND_DISK)
        accepted[key] = acc
        timed(f"{key}s_accepted", acc.count)

    indiv = individuals(accepted["prescription"]).persist(StorageLevel.MEMORY_AND_DISK)
    timed("prescriptions_individual", indiv.count)

    side = quarantine_rows(ins)
    side_files = write_quarantine(spark, side, out_dir)

    result = join_consolidated(indiv, accepted["physician"], accepted["drug"], max_broadcast_rows)
    result = result.persist(StorageLevel.MEMORY_AND_DISK)
    export_path = f"{out_dir}/{export_name}"

    def export():
        write_named_text(to_text_lines(result, keep_commas), export_path, header=HEADER)
        return result.count()

    timed("consolidated", export)
    for ing in (ins.drugs, ins.physicians, ins.prescriptions):
        ing.tagged.unpersist()
    audit_df = spark.createDataFrame(audit, "stage string, rows bigint, elapsed_ms bigint")
    write_named_text(audit_df.select(F.concat_ws(",", "stage", "rows", "elapsed_ms").alias("line")),
                     f"{out_dir}/audit.csv", header="stage,rows,elapsed_ms")
    return StrictRun(result, audit_df, export_path, side_files)


#: The file that names the newest complete run of ``consolidate_files`` in an output folder.
CURRENT = "current.txt"


def consolidate_files(spark: SparkSession, drugs: Sequence[str], physicians: Sequence[str], prescriptions: Sequence[str], out_dir: str) -> StrictRun:
    """The whole strict job from named text files or web addresses.

    Every input is checked before anything is written. The first line of each file is its
    header and takes no part, though the next line is still line 2. Commas inside quoted
    names stay, so a drug file's ``"AB, C"`` joins a prescription file's bare ``AB, C``.

    Each run writes into a folder of its own below ``out_dir``; only when all its outputs are
    there does the file ``current.txt`` name that folder, in one rename. Readers that follow
    it (``current_run``) see the outputs of one run and never side files of an earlier one.
    """
    inputs = (drugs, physicians, prescriptions)
    check_text_inputs(spark, [path for paths in inputs for path in paths])
    lines = [read_text_inputs(spark, paths).where("line_no > 1") for paths in inputs]
    name = f"run-{uuid.uuid4().hex}"
    run = run_strict(spark, *lines, out_dir=f"{out_dir}/{name}", keep_commas=True)
    write_named_text(spark.createDataFrame([(name,)], "line string"), f"{out_dir}/{CURRENT}")
    return run


def current_run(spark: SparkSession, out_dir: str) -> str:
    """The folder with the outputs of the newest complete run below ``out_dir``."""
    return f"{out_dir}/{spark.read.text(f'{out_dir}/{CURRENT}').first()['value']}"


# Header names of the fields that lenient consolidation uses, as written in the files.
LENIENT_DRUG_COLUMNS = {
    "Drug Name": "drug_simple_name",
    "Generic Name": "drug_generic_name",
    "Opioid Drug Flag": "drug_opioid_flag",
    "Long-Acting Opioid Drug Flag": "drug_long_acting_opioid_flag",
    "Antibiotic Drug Flag": "drug_antibiotic_flag",
    "Antipsychotic Drug Flag": "drug_antipsychotic_flag",
}
LENIENT_PHYSICIAN_COLUMNS = {"NPI": "npi_text", "Medical school name": "medical_school"}
LENIENT_PRESCRIPTION_COLUMNS = {
    "npi": "npi_text",
    "nppes_provider_first_name": "first_name",
    "drug_name": "drug_simple_name",
    "generic_name": "drug_generic_name",
    "bene_count": "bene_count",
    "total_claim_count": "total_claim_count",
}


def _pick(df: DataFrame, names: dict[str, str]) -> DataFrame:
    return df.select(*[F.col(f"`{src}`").alias(dst) for src, dst in names.items()])


def consolidate_lenient(spark: SparkSession, drug_path: str, physician_path: str, prescription_path: str,
                        max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Consolidation by header names, without line validation.

    Only physicians are deduplicated (the first row of an NPI in file order); repeated
    drug rows multiply the matches. A first name of spaces is kept.
    """
    drugs = _pick(read_delimited(spark, drug_path, ","), LENIENT_DRUG_COLUMNS)
    drugs = drugs.select(*[F.trim(F.col(c)).alias(c) for c in drugs.columns])
    phys_raw = read_delimited(spark, physician_path, ",")
    order = F.struct(F.col("_metadata.file_path"), F.col("_metadata.file_block_start"), F.monotonically_increasing_id())
    phys = (phys_raw.select(F.col("`NPI`").alias("npi_text"), F.col("`Medical school name`").alias("medical_school"), order.alias("_o"))
            .groupBy("npi_text").agg(F.min_by("medical_school", "_o").alias("medical_school")))
    rx = _pick(read_delimited(spark, prescription_path, "\t"), LENIENT_PRESCRIPTION_COLUMNS)
    rx = rx.where(F.col("first_name").isNotNull())
    joined = rx.join(broadcast_if_small(drugs, max_broadcast_rows), DRUG_KEY, "inner").join(phys, "npi_text", "inner")
    return joined.select(
        F.col("npi_text").try_cast("bigint").alias("npi"),
        "drug_simple_name",
        "drug_generic_name",
        F.col("bene_count").try_cast("int").alias("bene_count"),
        F.col("total_claim_count").try_cast("int").alias("total_claim_count"),
        "medical_school",
        *list(LENIENT_DRUG_COLUMNS.values())[2:],
    )


def run_lenient(spark: SparkSession, drug_path: str, physician_path: str, prescription_path: str, out_path: str) -> tuple[DataFrame, dict]:
    """Lenient job: writes the result as CSV with a header and reports row counts."""
    result = consolidate_lenient(spark, drug_path, physician_path, prescription_path).persist(StorageLevel.MEMORY_AND_DISK)
    write_csv(result, out_path)
    counts = {
        "drugs": read_delimited(spark, drug_path, ",").count(),
        "physicians": read_delimited(spark, physician_path, ",").count(),
        "prescriptions": read_delimited(spark, prescription_path, "\t").count(),
        "result": result.count(),
    }
    for name, n in counts.items():
        LOG.info("lenient %s: %d rows", name, n)
    return result, counts


# Jobs over a folder of line tables (drug_lines, physician_lines, prescription_lines).

def _line_tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    from tablecraft.session import read_table
    return tuple(read_table(spark, folder, n) for n in ("drug_lines", "physician_lines", "prescription_lines"))


def consolidate_strict_job(spark: SparkSession, folder: str) -> DataFrame:
    """Runs the whole strict job into a fresh run folder and returns the consolidated rows."""
    from tablecraft.session import new_run_dir
    return run_strict(spark, *_line_tables(spark, folder), out_dir=new_run_dir(spark, "consolidate_strict")).result


def consolidation_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    from tablecraft.session import new_run_dir
    return run_strict(spark, *_line_tables(spark, folder), out_dir=new_run_dir(spark, "consolidation_audit")).audit


def consolidated_text_export_job(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the named export and returns its lines, header first, as read back from the file."""
    from tablecraft.session import new_run_dir
    run = run_strict(spark, *_line_tables(spark, folder), out_dir=new_run_dir(spark, "consolidated_text_export"))
    return spark.read.text(run.export_path).withColumnRenamed("value", "line")


def quarantine_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the side files and returns their lines, as read back from the written files."""
    from tablecraft.session import new_run_dir
    out_dir = new_run_dir(spark, "quarantine_files")
    ins = ingest_all(*_line_tables(spark, folder))
    for ing in (ins.drugs, ins.physicians, ins.prescriptions):
        ing.tagged.persist(StorageLevel.MEMORY_AND_DISK)
    written = write_quarantine(spark, quarantine_rows(ins), out_dir)
    if not written:
        return spark.createDataFrame([], "file_name string, kind string, message string")
    back = spark.read.text([f"{out_dir}/{n}" for n in written])
    name = source_file_name(F.col("_metadata.file_path"))
    return back.select(name.alias("file_name"), F.regexp_extract(name, r"\.([a-z]+)$", 1).alias("kind"),
                       F.col("value").alias("message"))


def rejected_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    return rejected_lines(*_line_tables(spark, folder))


def duplicate_key_report_job(spark: SparkSession, folder: str) -> DataFrame:
    drugs, _, rx = _line_tables(spark, folder)
    return duplicate_keys(drugs, rx)


def _ingest_job(spark: SparkSession, folder: str, table: str, spec) -> DataFrame:
    """Writes an input's side files and accepted rows, and returns the accepted table."""
    from tablecraft.session import new_run_dir, read_table
    out_dir = new_run_dir(spark, f"ingest_{table}")
    ing = ingest(read_table(spark, folder, table), spec)
    ing.tagged.persist(StorageLevel.MEMORY_AND_DISK)
    msgs = ing.rejected.select(F.concat(source_file_name("source"), F.lit(".error")).alias("file_name"), "message")
    if ing.repeats is not None:
        msgs = msgs.unionByName(ing.repeats.select(F.concat(source_file_name("source"), F.lit(".dup")).alias("file_name"), "message"))
    write_quarantine(spark, msgs, out_dir)
    ing.accepted.write.parquet(f"{out_dir}/accepted")
    ing.tagged.unpersist()
    return spark.read.parquet(f"{out_dir}/accepted")


def ingest_drugs_job(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest_job(spark, folder, "drug_lines", DRUGS)


def ingest_physicians_job(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest_job(spark, folder, "physician_lines", PHYSICIANS)


def ingest_prescriptions_job(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest_job(spark, folder, "prescription_lines", PRESCRIPTIONS)


#: Prescribing per medical school over the view ``consolidated``, the rows of the strict consolidation.
SCHOOL_PROFILE_SQL = """
SELECT medical_school, count(DISTINCT npi) AS prescribers, CAST(coalesce(sum(total_claim_count), 0) AS BIGINT) AS claims,
       CAST(coalesce(sum(total_claim_count) FILTER (WHERE drug_opioid_flag = 'Y'), 0) AS BIGINT) AS opioid_claims,
       CAST(coalesce(sum(total_claim_count) FILTER (WHERE drug_long_acting_opioid_flag = 'Y'), 0) AS BIGINT) AS long_acting_opioid_claims,
       CAST(coalesce(sum(total_claim_count) FILTER (WHERE drug_antibiotic_flag = 'Y'), 0) AS BIGINT) AS antibiotic_claims,
       CAST(coalesce(sum(total_claim_count) FILTER (WHERE drug_antipsychotic_flag = 'Y'), 0) AS BIGINT) AS antipsychotic_claims,
       opioid_claims / nullif(claims, 0) AS opioid_share
FROM consolidated GROUP BY medical_school
"""


def school_profile(consolidated: DataFrame) -> DataFrame:
    """Per medical school: prescribers, claims, and the claims of each flagged drug class.

    Claims are first summed per prescriber, so a school with very many rows spreads over its
    prescribers and needs no distinct count.
    """
    classes = ("opioid", "long_acting_opioid", "antibiotic", "antipsychotic")
    claims = F.coalesce("total_claim_count", F.lit(0)).cast("long")
    sums = [F.sum(claims).alias("claims")] + [F.sum(F.when(F.col(f"drug_{c}_flag") == "Y", claims).otherwise(0)).alias(f"{c}_claims") for c in classes]
    one = consolidated.groupBy("medical_school", "npi").agg(*sums)
    names = ["claims", *[f"{c}_claims" for c in classes]]
    school = one.groupBy("medical_school").agg(F.count("npi").alias("prescribers"), *[F.sum(n).alias(n) for n in names])
    return school.withColumn("opioid_share", F.try_divide("opioid_claims", "claims"))


def school_prescribing_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return school_profile(consolidate_strict(*_line_tables(spark, folder)))
