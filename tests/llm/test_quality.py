"""Text statistics against plain Python, and outliers among made-up documents."""

from collections import Counter

from tablecraft.llm.quality import judge_quality
from tests.llm.conftest import ODD_TEXTS, prose

SPACE = " \t\n\x0b\x0c\r"


def expected(text):
    text = text or ""
    words = "".join(" " if c in SPACE else c for c in text).split(" ")
    words = [w for w in words if w]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if x.strip(SPACE)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(inside)


def test_statistics_equal_plain_counts(spark, odd_docs, data_root):
    got = {r[0]: tuple(r)[1:6] for r in judge_quality(odd_docs).collect()}
    assert got == {i: expected(t) for i, t in enumerate(ODD_TEXTS)}
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    got = {r[0]: tuple(r)[1:6] for r in judge_quality(docs).collect()}
    assert got == {r["doc_id"]: expected(r["text"]) for r in docs.collect()}


def test_outliers_are_rejected_and_ordinary_documents_kept(spark):
    rows = [(i, prose(i, 60 + i % 90), "en", "a") for i in range(200)]
    rows += [(1000 + i, prose(i, 80).replace(" ", "### "), "en", "a") for i in range(5)]
    out = {r["doc_id"]: r for r in judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert all(out[i]["kept"] for i in range(200))
    assert not any(out[1000 + i]["kept"] or out[1000 + i]["base_failed"] for i in range(5))


def test_no_documents(no_docs):
    assert judge_quality(no_docs).count() == 0
