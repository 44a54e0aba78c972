"""Phrases against plain word positions; templates with small changes."""

import re

from tablecraft.llm.license_texts import PHRASES, TEMPLATES
from tablecraft.llm.licenses import scan_licenses
from tests.llm.conftest import ODD_TEXTS, prose


def base(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
    places = [(i, label) for phrase, label in PHRASES for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split()]
    at = [i for i, _ in places]
    return len(words), len(at), min(at, default=None), max(at, default=None), ",".join(sorted({x for _, x in places}))


def test_scan(spark, no_docs):
    grant = TEMPLATES[0][1]
    texts = ODD_TEXTS + [
        "Released under the MIT License. Under the MIT license!", "Apache License, Version 2.0 and CC-BY-NC 4.0; apache license version 20", f"{prose(1, 90)} {grant} {prose(2, 5000)}",
        grant.replace("without restriction", "quite without any restriction").replace("sublicense", ""), " ".join(grant.split()[:20]), "This work is licensed under the GNU General Public License, version 3.",
    ]
    out = {r["doc_id"]: r for r in scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert {i: tuple(r)[1:6] for i, r in out.items()} == {i: base(t) for i, t in enumerate(texts)}
    assert [out[len(ODD_TEXTS) + i]["labels"] for i in range(6)] == ["mit", "apache-2,cc-by-nc", "mit", "mit", "", "gpl-3"]
    assert all(r["labels"] == "" and r["score"] == 0 for i, r in out.items() if i < len(ODD_TEXTS))
    assert scan_licenses(no_docs).count() == 0
