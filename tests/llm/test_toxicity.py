"""Disguised words are restored; held-out documents are scored well."""

import itertools
import random

import numpy as np
import pytest

from tablecraft.llm import toxicity
from tablecraft.llm.toxicity import THRESHOLD, fit, held_out, letter_trigrams, restore, score_documents
from tests.llm.conftest import ODD_TEXTS, prose

INSULTS = ["grumblefink", "snotwagon"]  # invented for this test


def test_disguises(spark, odd_docs, no_docs):
    rows = [(i, f"{prose(i, 30)} {INSULTS[i % 2] if i % 3 == 0 else ''} {' '.join(f'n{i * 31 + k}' for k in range(9))}", int(i % 3 == 0)) for i in range(240)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    language = letter_trigrams(docs)
    for plain, disguised in [("grumblefink", "grumbl3fink"), ("snotwagon", "sn0tw4g0n"), ("snotwagon", "snooootwagon")]:
        assert restore(disguised, language) == plain
    model = fit(docs, docs.select("doc_id", "toxic"))
    # disguises made up for the test: separators, spaces, doubled and stretched letters
    hidden = ["such a s n o t w a g o n there", "snot-wagon", "snot.wagon", "snottwagon", f"sn{'o' * 60}twagon", "( S N O T W A G O N ).", "g.r-u.m-b.l-e.f-i.n-k"]
    assert score_documents(spark.createDataFrame([(t,) for t in hidden], "text string"), model).where(f"score < {THRESHOLD}").count() == 0
    tests = ["you sn0tw4gon there", "you s n o t w a g o n there", "g.r.u.m.b.l.e.f.i.n.k", "SNOTWAGONS!", "snooootwagon", prose(5, 400), "the 3rd of 10 items, v2.0", None, ""]
    scores = [r["score"] for r in score_documents(spark.createDataFrame([(i, t) for i, t in enumerate(tests)], "i int, text string"), model).orderBy("i").collect()]
    assert [s >= THRESHOLD for s in scores] == [True] * 5 + [False] * 4
    assert score_documents(odd_docs, model).count() == len(ODD_TEXTS)
    empty = fit(no_docs, docs.select("doc_id", "toxic").limit(0))
    assert score_documents(odd_docs, empty).where("score between 0 and 1").count() == len(ODD_TEXTS)


@pytest.mark.parametrize("between", [-1.0, 3.0])
def test_restored_text_is_the_best_of_all_readings(between):
    rng = random.Random(4)
    language = np.log(np.random.default_rng(4).dirichlet(np.full(28, 0.3), (28, 28)) + 1e-9)

    def plainly(text):
        best = (-np.inf, "")
        for path in itertools.product(*[toxicity._readings(c, text[i - 1] if i else "", between) for i, c in enumerate(text)]):
            p, q, score, out = 0, 0, 0.0, ""
            for part, symbol, cost in path:
                score += cost
                if symbol >= 0 and not symbol == q == 0:
                    score, p, q, out = score + language[p, q, symbol], q, symbol, out + part
            best = max(best, (score + (language[p, q, 0] if q else 0.0), out))
        return best[1]

    for _ in range(300):
        text = "".join(rng.choice("aabbil1!4 .-é%") for _ in range(rng.randrange(1, 9)))
        if not toxicity._STRETCHED.search(text):
            assert restore(text, language, between) == plainly(text)


def test_held_out_accuracy(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    scored = score_documents(docs.where(held_out()), fit(docs, labels.where(~held_out())))
    rows = scored.join(labels, "doc_id").select("score", "toxic").collect()
    hits = sum(r["score"] >= THRESHOLD for r in rows if r["toxic"])
    assert hits >= 0.9 * sum(r["toxic"] for r in rows)
    assert sum(r["score"] >= THRESHOLD for r in rows if not r["toxic"]) <= 0.03 * len(rows)
