"""Phrases against counting every run of words in plain Python."""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa

from tablecraft.llm import collocations as phrases
from tablecraft.llm.collocations import collocations
from tests.llm.conftest import ODD_TEXTS


def plainly(docs, listed):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in docs:
        lang = lang or "und"
        lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", lowered):
            words = [w for w in re.split(r"[ \t]+", piece) if w]
            totals[lang] += len(words)
            for n in range(1, 5):
                counts[lang].update(zip(*[words[i:] for i in range(n)]))
    out = []
    for lang, f in counts.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= 30}
        inside = lambda p, q: len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))
        rows = []
        for p, a in phrases.items():
            if any(100 * b >= 80 * a and inside(p, q) for q, b in phrases.items()):
                continue
            score, _, l, r = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:listed], 1)]
    return sorted(out)


def test_phrases_equal_plain_counts(spark):
    rng, stock = random.Random(8), "New York City .|the of|a a a a|in the house|Über uns|und,so weiter|one\ttwo".split("|")
    docs = [(rng.choice(["en", "de", None]), " ".join(rng.choice([*stock, "the", "a", "x", ",", ".\n", "!", f"rare{rng.randrange(999)}"]) for _ in range(rng.randrange(90)))) for _ in range(400)]
    docs += [("en", t) for t in ODD_TEXTS] + [("en", "same line again and again")] * 40
    table = spark.createDataFrame([(*d, "mine", 7) for d in docs], "lang string, text string, phrase string, n int").repartition(5)
    for listed in (12, 2000):
        assert sorted(map(tuple, collocations(table, listed=listed).collect())) == plainly(docs, listed)


def test_tables_without_phrases(odd_docs, no_docs):
    assert collocations(no_docs).count() == 0 and collocations(odd_docs.where("doc_id < 6")).count() == 0


def test_tasks_hold_one_row_of_words_at_a_time(spark, monkeypatch):
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before, real = spark.conf.get(setting), phrases.count_stripes

    def checked(words, *args):
        def one_row_each(batches):
            for batch in batches:
                assert batch.num_rows == 1
                yield pa.RecordBatch.from_arrays([pa.array([1])], ["n"])

        assert words.mapInArrow(one_row_each, "n long").count() == 2
        return real(words, *args)

    monkeypatch.setattr(phrases, "count_stripes", checked)
    table = spark.createDataFrame([(lang, "in the house " * 40) for lang in ("en", "de")], "lang string, text string").coalesce(1)
    assert collocations(table).count() > 0
    assert spark.conf.get(setting) == before
