"""The sketch search against exact containment of every item in every document."""

from tablecraft.llm.decontamination import benchmark_leaks
from tests.llm.conftest import ODD_TEXTS, prose


def shingles(text):
    words = (text or "").lower().replace(".", " ").replace(",", " ").split()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def test_leaks_equal_exact_containment(spark, odd_docs, no_docs):
    items = [(i, prose(900 + i, n)) for i, n in enumerate([3, 5, 9, 17, 30, 64, 150])] + [(7, None), (None, "lost item"), (8, prose(901, 5))]
    docs = [(100 + i, t) for i, t in enumerate(ODD_TEXTS)]
    for i, text in items[:7]:
        words = text.split()
        for cut in range(4):
            hit = words[: max(1, len(words) - cut * len(words) // 8)]
            docs.append((1000 + 10 * i + cut, f"{prose(i, 400)} {' '.join(hit).upper()}, {prose(cut, 3000)}"))
    table = spark.createDataFrame(items, "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]) for r in benchmark_leaks(spark.createDataFrame(docs, "doc_id long, text string"), table).collect()}
    held = {(d, i) for d, t in docs for i, x in items if i is not None and shingles(x) and len(shingles(x) & shingles(t)) >= 0.8 * len(shingles(x))}
    assert got == held and len(held) > 10
    assert benchmark_leaks(no_docs, table).count() == 0 and benchmark_leaks(odd_docs, table.limit(0)).count() == 0
