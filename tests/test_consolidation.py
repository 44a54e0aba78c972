"""Strict and lenient consolidation on small hand-made files.

All names, identifiers and schools below are made up for the test.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tablecraft.operators.records import SPECS, ingest
from tablecraft.plans.consolidation import consolidate_files, consolidate_lenient, consolidate_strict, current_run, run_strict

BOM = "﻿"
DRUG_HEADER = (BOM + "Drug Name,Generic Name,a,b,c,d,e,f,g,h,i,j,k,l,m, Opioid Drug Flag , Long-Acting Opioid Drug Flag ,"
               " Antibiotic Drug Flag , Antipsychotic Drug Flag ")
FILL13 = ",".join(["1"] * 13)
DRUGS = [
    DRUG_HEADER,
    f'ALPHAZOL ,ALPHAZOL,{FILL13},N ,N ,N ,N ',          # name matches only after trimming
    f"BETAMIN,BETAMIN,{FILL13},Y ,N ,N ,N ",
    f"GAMMA,GAMMA ONE,{FILL13},N ,N ,Y ,N ",
    f"GAMMA,GAMMA TWO,{FILL13},N ,N ,N ,Y ",
    f"DELTA,DELTA,{FILL13},N ,N ,N ,N ",
    f"DELTA,DELTA,{FILL13},N ,N ,N ,N ",                 # identical repeat: both go
    f"EPSILON,EPSILON,{FILL13},y ,N ,N ,N ",             # lower-case flag fails the pattern
]
PHYS_HEADER = "NPI," + ",".join(f"h{i}" for i in range(2, 10)) + ",Medical school name," + ",".join(f"t{i}" for i in range(11, 44))


def phys(npi: str, school: str, extra: str = "x") -> str:
    return ",".join([npi] + [extra] * 8 + [school] + [""] * 33)


PHYSICIANS = [PHYS_HEADER, phys("1000000001", "NORTH SCHOOL"), phys("1000000002", '"WEST, SCHOOL"'),
              phys("1000000001", "OTHER SCHOOL")]                       # repeated NPI: first line wins
RX_HEADER = "\t".join(["npi", "nppes_provider_last_org_name", "nppes_provider_first_name", "c", "s", "sp", "f",
                       "drug_name", "generic_name", "bene_count", "total_claim_count"] + [f"x{i}" for i in range(12, 22)])


def rx(npi, first, drug, generic, bene, claims, n_fields=21):
    base = [npi, "LAST", first, "CITY", "ST", "SPEC", "S", drug, generic, bene, claims]
    return "\t".join(base + [""] * (n_fields - len(base)))


PRESCRIPTIONS = [
    RX_HEADER,
    rx("1000000001", "ANA", "ALPHAZOL", "ALPHAZOL", "17", "27"),
    rx("1000000001", "ANA", "BETAMIN", "BETAMIN", "", "16", n_fields=22),   # 22 fields: rejected
    rx("1000000001", "ANA", "BETAMIN", "BETAMIN", "16", "16"),
    rx("1000000002", "RUI", "GAMMA", "GAMMA ONE", "12", "12"),
    rx("1000000002", "RUI", "GAMMA", "GAMMA TWO", "15", "15"),
    rx("1000000002", "RUI", "OMEGA", "OMEGA", "11", "11"),                  # unknown drug
    rx("1000000009", "EVA", "BETAMIN", "BETAMIN", "11", "11"),              # unknown physician
    rx("1000000002", "   ", "BETAMIN", "BETAMIN", "20", "20"),              # institution (blank first name)
    rx("1000000001", "ANA", "DELTA", "DELTA", "13", "13"),                  # drug key repeated: dropped
    "",
]


def lines_df(spark, lines, source):
    return spark.createDataFrame([(source, i + 1, ln) for i, ln in enumerate(lines)], "source string, line_no bigint, line string")


def _inputs(spark):
    return (lines_df(spark, DRUGS, "drugs.csv"), lines_df(spark, PHYSICIANS, "physicians.csv"),
            lines_df(spark, PRESCRIPTIONS, "prescriptions.txt"))


def test_strict_keeps_the_four_expected_rows(spark):
    got = sorted(tuple(r) for r in consolidate_strict(*_inputs(spark)).collect())
    assert got == [
        (1000000001, "ALPHAZOL", "ALPHAZOL", 17, 27, "NORTH SCHOOL", "N", "N", "N", "N"),
        (1000000001, "BETAMIN", "BETAMIN", 16, 16, "NORTH SCHOOL", "Y", "N", "N", "N"),
        (1000000002, "GAMMA", "GAMMA ONE", 12, 12, "WEST; SCHOOL", "N", "N", "Y", "N"),
        (1000000002, "GAMMA", "GAMMA TWO", 15, 15, "WEST; SCHOOL", "N", "N", "N", "Y"),
    ]


def test_joins_on_keys_do_not_parse_lines_again(spark):
    rx_lines = _inputs(spark)[2]
    records = ingest(rx_lines, SPECS["prescription_lines"])
    for joined in (records.repeats, records.accepted.join(spark.range(3).toDF("npi"), "npi"), records.accepted.where("drug_simple_name = 'GAMMA'")):
        plan = joined._jdf.queryExecution().optimizedPlan().toString()
        tests = [line for line in plan.splitlines() if "Filter" in line]
        assert tests and not any("element_at" in line for line in tests)


def test_strict_run_writes_side_files_export_and_audit(spark, scratch):
    run = run_strict(spark, *_inputs(spark), out_dir=f"file:{scratch}")
    names = sorted(os.listdir(scratch))
    assert "consolidated.csv" in names and "drugs.csv.error" in names and "drugs.csv.dup" in names
    assert "prescriptions.txt.error" in names and "physicians.csv.error" in names
    assert "prescriptions.txt.dup" not in names
    text = open(os.path.join(scratch, "consolidated.csv"), encoding="utf-8").read().splitlines()
    assert text[0].startswith("npi,drug_simple_name,") and len(text) == 5
    assert "1000000002,GAMMA,GAMMA ONE,12,12,WEST; SCHOOL,N,N,Y,N" in text
    dup = open(os.path.join(scratch, "drugs.csv.dup"), encoding="utf-8").read().splitlines()
    assert dup == ["Repeated key [DELTA,DELTA] times [2] in lines [6-7]"]
    audit = {r["stage"]: r["rows"] for r in run.audit.collect()}
    assert audit["drug_lines_read"] == len(DRUGS) and audit["consolidated"] == 4
    # Header, the 22-field line and the empty line are rejected; eight lines are valid.
    assert audit["prescription_lines_rejected"] == 3 and audit["prescription_lines_read"] == 11
    # A second run into the same folder replaces the export rather than appending to it.
    run_strict(spark, *_inputs(spark), out_dir=f"file:{scratch}")
    assert len(open(os.path.join(scratch, "consolidated.csv"), encoding="utf-8").read().splitlines()) == 5


def test_lenient_keeps_wide_rows_and_blank_first_names(spark, scratch):
    for name, lines, in (("d", DRUGS), ("p", PHYSICIANS), ("r", PRESCRIPTIONS)):
        os.makedirs(os.path.join(scratch, name))
        with open(os.path.join(scratch, name, "part.txt"), "w", encoding="utf-8") as f:
            f.write("\n".join(lines))
    out = consolidate_lenient(spark, f"file:{scratch}/d", f"file:{scratch}/p", f"file:{scratch}/r")
    got = out.select("npi", "drug_simple_name", "drug_generic_name").collect()
    keys = sorted(tuple(r) for r in got)
    # The 22-field line and the institution join; the repeated drug rows multiply.
    assert (1000000002, "BETAMIN", "BETAMIN") in keys
    assert keys.count((1000000001, "BETAMIN", "BETAMIN")) == 2
    assert keys.count((1000000001, "DELTA", "DELTA")) == 2
    assert (1000000002, "OMEGA", "OMEGA") not in keys
    assert out.where(F.col("drug_simple_name") == "ALPHAZOL").count() == 1


def test_files_keep_commas_in_names(spark, scratch):
    drugs = [DRUG_HEADER, f'"AB, C","AB, ""C""",{FILL13},Y,N,N,N', f"AB; C,AB; C,{FILL13},N,N,N,N"]
    prescriptions = [RX_HEADER, rx("1000000001", "ANA", "AB, C", 'AB, ""C""', "17", "27"), rx("1000000002", "RUI", "AB; C", "AB; C", "", "12"), "not a record"]
    paths = []
    for name, lines in (("drugs.csv", drugs), ("physicians.csv", PHYSICIANS), ("prescriptions.txt", prescriptions)):
        paths.append([f"file://{scratch}/{name}"])
        with open(os.path.join(scratch, name), "w", encoding="utf-8") as f:
            f.write("\n".join(lines))
    run = consolidate_files(spark, *paths, f"file:{scratch}/out")
    assert sorted(tuple(r)[:6] for r in run.result.collect()) == [
        (1000000001, "AB, C", 'AB, ""C""', 17, 27, "NORTH SCHOOL"), (1000000002, "AB; C", "AB; C", None, 12, "WEST, SCHOOL")]
    first = current_run(spark, f"file:{scratch}/out")
    back = spark.read.option("header", True).option("escape", '"').csv(f"{first}/consolidated.csv")
    assert {(r["drug_generic_name"], r["medical_school"]) for r in back.collect()} == {('AB, ""C""', "NORTH SCHOOL"), ("AB; C", "WEST, SCHOOL")}
    assert spark.read.text(f"{first}/prescriptions.txt.error").collect()[0][0] == "Invalid record [not a record] at line 4"

    # Without the bad line, the next run has no side files at all.
    with open(os.path.join(scratch, "prescriptions.txt"), "w", encoding="utf-8") as f:
        f.write("\n".join(prescriptions[:-1]))
    consolidate_files(spark, *paths, f"file:{scratch}/out")
    second = current_run(spark, f"file:{scratch}/out")
    assert second != first and {n for n in os.listdir(second.removeprefix("file:")) if not n.startswith(".")} == {"consolidated.csv", "audit.csv"}


def test_files_are_checked_before_anything_is_written(spark, scratch):
    with open(os.path.join(scratch, "there.csv"), "w", encoding="utf-8") as f:
        f.write(DRUG_HEADER)
    there = [f"file://{scratch}/there.csv"]
    with pytest.raises(RuntimeError, match="missing.txt"):
        consolidate_files(spark, there, there, [f"file://{scratch}/missing.txt"], f"file:{scratch}/out")
    assert os.listdir(scratch) == ["there.csv"]
