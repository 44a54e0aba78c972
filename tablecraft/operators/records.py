"""Loading a delimited record type from its declaration.

A :class:`RecordSpec` says how many fields a line has, the separator, the whole-line
pattern that a valid line must match, which 1-based fields to keep and how to type them,
the key, and what to do with a key found on several valid lines. :func:`ingest` turns a
table of numbered lines ``(source, line_no, line)`` into lazy DataFrames of accepted rows,
rejected lines and repeated-key reports.

Everything is a column expression or a hash aggregate with a map-side partial step, so
lines are never shuffled whole: fields are extracted and cleaned before the only shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecraft.functions.fields import (
    clean_field,
    composite_key,
    digits_to_int,
    digits_to_long,
    field_at,
    full_match,
    normalize_flag,
    split_fields,
)

REJECT_ALL = "reject_all"
# Characters that Java's ``.`` does not match.
LINE_TERMINATORS = "[\\n\\r\\u0085\\u2028\\u2029]"
KEEP_FIRST = "keep_first"


@dataclass(frozen=True)
class Field:
    """One kept field: output name, 1-based position and kind (text, long, int or flag)."""

    name: str
    position: int
    kind: str = "text"


@dataclass(frozen=True)
class RecordSpec:
    """Declaration of one delimited record type."""

    table_name: str
    sep: str
    n_fields: int
    pattern: str
    fields: tuple[Field, ...]
    key: tuple[str, ...]
    on_repeat: str = REJECT_ALL
    # A cheap necessary condition tested before ``pattern``, such as its fixed suffix.
    guard: str | None = None
    # A pattern without backtracking that, on lines free of line terminators and given
    # the guard, accepts exactly the lines that ``pattern`` accepts.
    fast_pattern: str | None = None
    report_repeats: bool = True
    # Commas inside quoted fields stay commas instead of becoming semicolons.
    keep_commas: bool = False
    extra: dict = field(default_factory=dict)

    @property
    def key_fields(self) -> tuple[Field, ...]:
        by_name = {f.name: f for f in self.fields}
        return tuple(by_name[k] for k in self.key)


# The record types of the consolidation inputs. Patterns are Java regular expressions that
# must match the whole line: two names with a letter each, then four Y/N flags at the end;
# a ten-digit NPI and a comma; a ten-digit NPI and a tab.
DRUGS = RecordSpec(
    table_name="drug_lines",
    sep=",",
    n_fields=19,
    pattern=r".+[A-Za-z].+,.+[A-Za-z].+,.*(,[ ]*(Y|N)[ ]*){4}",
    guard=r"(?:,[ ]*(?:Y|N)[ ]*){4}\z",
    # The four flags must be the last four commas, so the line is valid when: a letter
    # after the first character, then a comma at least two characters later (the first
    # such comma is the best end of the drug name), then a letter after the next
    # character, then at least five more commas (a field end before the flags).
    fast_pattern=r"\A.[^A-Za-z]*+[A-Za-z].[^,]*+,.[^A-Za-z]*+[A-Za-z].(?:[^,]*+,){5}",
    fields=(
        Field("drug_simple_name", 1),
        Field("drug_generic_name", 2),
        Field("drug_opioid_flag", 16, "flag"),
        Field("drug_long_acting_opioid_flag", 17, "flag"),
        Field("drug_antibiotic_flag", 18, "flag"),
        Field("drug_antipsychotic_flag", 19, "flag"),
    ),
    key=("drug_simple_name", "drug_generic_name"),
    on_repeat=REJECT_ALL,
)

PHYSICIANS = RecordSpec(
    table_name="physician_lines",
    sep=",",
    n_fields=43,
    pattern=r"[0-9]{10},.+",
    fields=(Field("npi", 1, "long"), Field("medical_school", 10)),
    key=("npi",),
    on_repeat=KEEP_FIRST,
    report_repeats=False,
)

PRESCRIPTIONS = RecordSpec(
    table_name="prescription_lines",
    sep="\t",
    n_fields=21,
    pattern=r"[0-9]{10}\t.+",
    fields=(
        Field("npi", 1, "long"),
        Field("drug_simple_name", 8),
        Field("drug_generic_name", 9),
        Field("first_name", 3),
        Field("bene_count", 10, "int"),
        Field("total_claim_count", 11, "int"),
    ),
    key=("npi", "drug_simple_name", "drug_generic_name"),
    on_repeat=REJECT_ALL,
)

SPECS = {s.table_name: s for s in (DRUGS, PHYSICIANS, PRESCRIPTIONS)}


def _typed(cleaned: Column, kind: str) -> Column:
    if kind == "long":
        return digits_to_long(cleaned)
    if kind == "int":
        return digits_to_int(cleaned)
    if kind == "flag":
        return normalize_flag(cleaned)
    return cleaned


def is_valid(line: Column, fields: Column, spec: RecordSpec) -> Column:
    """Exact field count, then the optional guard, then the whole-line pattern.

    ``And`` evaluates left to right and stops at the first false, so the costly pattern
    only runs on lines that already have the right width and suffix.
    """
    cond = F.size(fields) == F.lit(spec.n_fields)
    if spec.guard:
        cond = cond & line.rlike(spec.guard)
    if spec.fast_pattern:
        plain = ~line.rlike(LINE_TERMINATORS)
        return cond & F.when(plain, line.rlike(spec.fast_pattern)).otherwise(full_match(line, spec.pattern))
    return cond & full_match(line, spec.pattern)


def spread(lines: DataFrame) -> DataFrame:
    """Spreads a scan that yields fewer partitions than the cluster has cores.

    Parsing costs far more than moving a line, so a small input held in one file block
    is redistributed round-robin; a large input already has enough splits and is left
    alone, without a shuffle.
    """
    cores = lines.sparkSession.sparkContext.defaultParallelism
    if lines.rdd.getNumPartitions() < cores:
        return lines.repartition(cores)
    return lines


def tag_lines(lines: DataFrame, spec: RecordSpec) -> DataFrame:
    """Adds ``fields`` and ``valid`` to ``(source, line_no, line)``."""
    lines = spread(lines)
    fields = split_fields(F.col("line"), spec.sep)
    return lines.select(
        "source", "line_no", "line", fields.alias("fields")
    ).withColumn("valid", is_valid(F.col("line"), F.col("fields"), spec))


def rejected_lines(tagged: DataFrame, spec: RecordSpec) -> DataFrame:
    """One row per rejected line with the message ``Invalid record [<line>] at line <n>``."""
    return tagged.where(~F.col("valid")).select(
        F.lit(spec.table_name).alias("table_name"),
        "source",
        "line_no",
        F.format_string("Invalid record [%s] at line %d", F.col("line"), F.col("line_no")).alias("message"),
    )


def valid_records(tagged: DataFrame, spec: RecordSpec, with_key_label: bool = False) -> DataFrame:
    """Typed kept fields of every valid line, with ``source`` and ``line_no``.

    With ``with_key_label`` a ``key_label`` column joins the cleaned key fields as text
    with ``,`` (the NPI keeps its leading zeros there).
    """
    fields = F.col("fields")
    cols = [F.col("source"), F.col("line_no")]
    for f in spec.fields:
        cols.append(_typed(clean_field(field_at(fields, f.position), spec.keep_commas), f.kind).alias(f.name))
    if with_key_label:
        parts = [clean_field(field_at(fields, f.position), spec.keep_commas) for f in spec.key_fields]
        cols.append(composite_key(*parts).alias("key_label"))
    records = tagged.where(F.col("valid")).select(*cols)
    # Joins and filters on the fields test them again. They must test the values computed here:
    # put before this step, each test would split and clean every line anew, many times over.
    return records.select(F.inline(F.array(F.struct(*records.columns))))


def dedup_reject_all(records: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Keeps only keys found on exactly one row; every row of a repeated key goes.

    A hash aggregate with a partial step: a hot key costs one counter per map task, not
    a sort of its rows.
    """
    others = [c for c in records.columns if c not in key]
    aggs = [F.count(F.lit(1)).alias("_n")] + [F.any_value(c).alias(c) for c in others]
    return records.groupBy(*key).agg(*aggs).where(F.col("_n") == 1).drop("_n")


def dedup_keep_first(records: DataFrame, key: tuple[str, ...], order: tuple[str, ...] = ("source", "line_no")) -> DataFrame:
    """Keeps one row per key: the one with the smallest ``order`` tuple."""
    others = [c for c in records.columns if c not in key]
    best = F.min_by(F.struct(*[F.col(c) for c in others]), F.struct(*[F.col(c) for c in order]))
    return records.groupBy(*key).agg(best.alias("_r")).select(*key, *[F.col(f"_r.{c}").alias(c) for c in others])


def duplicate_key_report(records: DataFrame, spec: RecordSpec) -> DataFrame:
    """One row per (source, key columns) found on two or more valid lines of that source.

    The counts are aggregated first with a map-side partial step; only the line numbers
    of keys that really repeat are gathered, in ascending order.
    """
    grouped = ["source", "key_label", *spec.key]  # different keys may share a label
    repeated = records.groupBy(*grouped).agg(F.count(F.lit(1)).alias("times")).where(F.col("times") >= 2)
    lines = records.select(*grouped, "line_no").join(repeated.select(*grouped), grouped, "left_semi")
    line_nos = F.array_join(F.transform(F.sort_array(F.collect_list("line_no")), lambda n: n.cast("string")), "-")
    listed = lines.groupBy(*grouped).agg(F.count(F.lit(1)).alias("times"), line_nos.alias("line_nos"))
    return listed.select(
        F.lit(spec.table_name).alias("table_name"),
        "source",
        "key_label",
        "times",
        "line_nos",
        F.format_string("Repeated key [%s] times [%d] in lines [%s]", "key_label", "times", "line_nos").alias("message"),
    )


@dataclass
class Ingested:
    """The lazy outputs of :func:`ingest` for one record type."""

    spec: RecordSpec
    tagged: DataFrame
    records: DataFrame
    accepted: DataFrame
    rejected: DataFrame
    repeats: DataFrame | None


def ingest(lines: DataFrame, spec: RecordSpec) -> Ingested:
    """Validate, type and deduplicate numbered lines by ``spec``."""
    tagged = tag_lines(lines, spec)
    records = valid_records(tagged, spec, with_key_label=spec.report_repeats)
    body = records.drop("key_label") if spec.report_repeats else records
    if spec.on_repeat == KEEP_FIRST:
        accepted = dedup_keep_first(body, spec.key)
    else:
        accepted = dedup_reject_all(body.drop("source", "line_no"), spec.key)
    keep = [f.name for f in spec.fields]
    accepted = accepted.select(*keep)
    repeats = duplicate_key_report(records, spec) if spec.report_repeats else None
    return Ingested(spec, tagged, records, accepted, rejected_lines(tagged, spec), repeats)
