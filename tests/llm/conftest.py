"""Small documents, invented for these tests, with nulls, ties, long and empty texts."""

from __future__ import annotations

import pytest

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau upsilon phi chi psi omega".split()


def prose(seed: int, n: int) -> str:
    """``n`` words in a fixed but irregular order."""
    state, out = seed * 7919 + 13, []
    for _ in range(n):
        state = (state * 1103515245 + 12345) % (1 << 31)
        out.append(WORDS[(state >> 16) % len(WORDS)])
    return " ".join(out)


ODD_TEXTS = [None, "", " ", "\n\n", "one", "Ünïcode tëxt — with 漢字 and 𝒳", prose(1, 60), prose(1, 60), prose(2, 9000), "a  b   c ", "tail \n", "x" * 3000]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with odd texts, a null source, and columns whose names operators might use themselves."""
    rows = [(i, t, "en", None if i % 2 else "s", i, "mine", 1.5) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, score string, words double")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
