"""Toxicity scores that see through disguised spelling."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.llm.tables import staged
from tablecraft.session import read_table

#: Characters that stand for letters in disguised words.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "l", "+": "t"}
#: Bounds of the classifier: labelled training documents it reads, and signs it keeps.
TRAINING_DOCS = 10_000
SIGNS = 5_000
#: Share of toxic documents among those that hold a sign, for the sign to count at all.
PRECISION = 0.8
#: Log-likelihood gain that a sign needs; six toxic documents and no clean one at a base rate of a tenth give 13.8.
EVIDENCE = 12.0
#: Documents from this score on are called toxic.
THRESHOLD = 0.3
#: Words whose score a task remembers before it starts afresh.
REMEMBERED_WORDS = 1_500_000

_LETTERS = np.zeros(256, np.int32)  # 0: border, 1 to 26: a to z, 27: any other letter
_LETTERS[ord("a"):ord("z") + 1] = np.arange(1, 27)
_LETTERS[0xC0:] = 27
_SIZE = 28
#: What makes a token ambiguous: a repeated letter, or a lookalike or separator beside a letter.
_AMBIGUOUS = re.compile(r"([^\W\d_])\1|[0-9@$!|+.*_-][^\W\d_]|[^\W\d_][0-9@$!|+.*_-]")
_WORD = re.compile(r"[^\W\d_]+")
_MARKS = "\"'()[]{}<>.,;:?*#%&-_/\\=~^`"
_STRETCHED = re.compile(r"(.)\1{3,}", re.S)
#: Three or more single characters between spaces, with any punctuation around them.
_SPACED = re.compile(r"(?<!\S)[^\w\s]*((?:[\w@$!|+]\s+){2,}[\w@$!|+])[^\w\s]*(?!\S)")
#: Log-likelihoods of readings: a lookalike for its letter, a letter typed twice, a separator or mark within a word, and a separator between words. The last is read both ways, as where spelled-out words end is often a close call.
_LOOKALIKE, _REPEATED, _WITHIN = -1.0, -1.0, -1.0
_BETWEEN = (-1.0, 3.0)
_SEPARATORS = frozenset(" .*_-")


def letter_trigrams(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Log probabilities of each letter after two others, counted over all documents.

    Tasks count on their own part of the corpus; the merged table has at most 28 cubed rows.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(_SIZE ** 3, np.int64)
        for batch in batches:
            for body in batch["text"].dropna():
                s = _LETTERS[np.frombuffer(f" {body.lower()} ".encode("latin-1", "replace"), np.uint8)]
                total += np.bincount((s[:-2] * _SIZE + s[1:-1]) * _SIZE + s[2:], minlength=_SIZE ** 3) if len(s) > 5000 else 0
                if len(s) <= 5000:
                    np.add.at(total, (s[:-2] * _SIZE + s[1:-1]) * _SIZE + s[2:], 1)
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"gram": seen, "n": total[seen]})

    rows = docs.select(F.col(text).alias("text")).mapInPandas(count, "gram long, n long").groupBy("gram").agg(F.sum("n")).collect()
    counts = np.full(_SIZE ** 3, 0.5)
    for gram, n in rows:
        counts[gram] += n
    counts = counts.reshape(_SIZE, _SIZE, _SIZE)
    return np.log(counts / counts.sum(axis=2, keepdims=True))


def _readings(c: str, before: str, between: float) -> list[tuple[str, int, float]]:
    """What one character may stand for: ``(text, symbol, cost)``, where symbol -1 leaves the word as it is."""
    if c in _SEPARATORS:
        return [(" ", 0, between), ("", -1, _WITHIN if c != " " else 0.0)]
    if c.isalpha():
        out = [(c, ord(c) - 96 if "a" <= c <= "z" else 27, 0.0)]
    else:
        out = [(x, ord(x) - 96, _LOOKALIKE) for x in LOOKALIKES.get(c, "")] or [(" ", 0, 0.0)]
        if c in "!+|":
            out.append(("", -1, 3 * _WITHIN))
    return out + [("", -1, _REPEATED)] if c == before else out


def restore(disguised: str, language: np.ndarray, between: float = _BETWEEN[0]) -> str:
    """The most likely plain words behind a disguised text (Viterbi over its character lattice).

    A character may stand for itself or for letters it looks like, or repeat the letter before
    it; a separator or space may end a word or stand within one. Each reading has a cost, and
    the trigram language model weighs the letters and word borders. The state is the last two
    symbols. Where all paths meet in one state, the text up to there is settled, so memory
    stays small however long the text. More than three equal characters in a row count as three.
    """
    settled: list[str] = []
    paths: dict[tuple[int, int], tuple[float, tuple | None]] = {(0, 0): (0.0, None)}
    before = ""

    def settle(link: tuple | None) -> None:
        back = []
        while link:
            link, text = link
            back.append(text)
        settled.extend(reversed(back))

    for c in _STRETCHED.sub(r"\1\1\1", disguised):
        after: dict[tuple[int, int], tuple[float, tuple | None]] = {}
        for text, symbol, cost in _readings(c, before, between):
            for (p, q), (score, link) in paths.items():
                if symbol < 0 or symbol == q == 0:  # nothing new, or one more border after a border
                    state, total = (p, q), score + cost
                else:
                    state, total = (q, symbol), score + cost + language[p, q, symbol]
                    link = (link, text)
                if state not in after or total > after[state][0]:
                    after[state] = (total, link)
        paths, before = after, c
        if len(paths) == 1:
            (state, (_, link)), = paths.items()
            settle(link)
            paths = {state: (0.0, None)}
    settle(max(((score + (language[p, q, 0] if q else 0.0), link) for (p, q), (score, link) in paths.items()), key=lambda x: x[0])[1])
    return "".join(settled)


def plain_words(token: str, language: np.ndarray) -> set[str]:
    """The words in one lower-cased token, as written and with disguises taken off.

    Spelled-out words come as one token with its spaces.
    """
    found = set(_WORD.findall(token))
    if " " in token:
        return {w for between in _BETWEEN for w in restore(token, language, between).split()}
    if found and _AMBIGUOUS.search(token):
        found.update(restore(token.strip(_MARKS), language).split())
    return found


def stems(word: str) -> list[str]:
    """A word and its openings: inflected forms share the opening."""
    return [word] + [f"{word[:n]}*" for n in range(4, 9) if len(word) >= n]


def tokens(text: str | None) -> set[str]:
    """The distinct lower-cased tokens of a text, and the spelled-out words (``w o r d``) as one token each."""
    low = (text or "").lower()
    out = set(low.split())
    out.update(" ".join(run.split()) for run in _SPACED.findall(low))
    return out


@dataclass
class ToxicityModel:
    """How likely a document is toxic that holds at least so many words of a stem.

    ``weights`` are keyed by stem and number of distinct words (1 to 3); ``rest`` is the rate
    among documents without any such sign, and ``language`` the letter model.
    """

    weights: dict[tuple[str, int], float]
    rest: float
    language: np.ndarray
    known: dict[str, tuple[str, ...]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.listed = {stem for stem, _ in self.weights}

    def score(self, text: str | None) -> float:
        """The strongest sign in the whole text; a text without any, such as an empty one, has the rest's rate."""
        found, known, seen = tokens(text), self.known, Counter()
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        for t in found:
            if (hits := known.get(t)) is None:
                known[t] = hits = tuple({s for w in plain_words(t, self.language) for s in stems(w)} & self.listed)
            if hits:
                seen.update(hits)
        return max([self.rest, *(self.weights.get((s, k), 0.0) for s, n in seen.items() for k in range(1, min(n, 3) + 1))])


def signs(text: str | None, language: np.ndarray) -> list[tuple[str, int]]:
    """Every stem of a text with each number of distinct words, up to 3, that it has at least."""
    words = {w for t in tokens(text) for w in plain_words(t, language)}
    return [(s, k) for s, n in Counter(s for w in words for s in stems(w)).items() for k in range(1, min(n, 3) + 1)]


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic") -> ToxicityModel:
    """Learns which words mark toxic documents.

    The letter model reads all of ``docs``. The classifier reads at most ``TRAINING_DOCS``
    labelled documents, chosen by a hash of their key; of near copies among them, which share
    the smallest hashes of their three-word runs, it reads the one with the smallest key, so that ordinary words of a much copied toxic
    document get no weight. It keeps at most ``SIGNS`` signs, the most telling ones, whose
    evidence is stronger than chance among so many words. Rows with a null label are left
    out; without toxic examples every document scores alike.
    """
    language = letter_trigrams(docs, text)
    chosen = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull()).select(F.col(key).alias("key"), F.col(label).cast("int").alias("toxic")).orderBy(F.xxhash64("key"), "toxic").limit(TRAINING_DOCS)
    sample = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text")).join(F.broadcast(chosen), "key")
    w = F.col("words")
    runs = F.transform(F.sequence(F.lit(0), F.greatest(F.size(w) - 3, F.lit(0))), lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)))
    look = F.slice(F.array_sort(F.array_distinct(runs)), 1, 3)
    sample = sample.withColumn("words", F.split(F.lower("text"), r"\s+")).groupBy(look.alias("look"), "toxic").agg(F.min(F.struct("key", "text")).alias("one"))
    sample = staged(sample.select("one.text", "toxic"), "toxicity")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = (Counter(), Counter())
        for batch in batches:
            for body, toxic in zip(batch["text"], batch["toxic"]):
                seen[toxic > 0].update(signs(body, language))
        for toxic, counter in enumerate(seen):
            rows = iter(counter.items())
            while some := list(islice(rows, 50_000)):
                yield pd.DataFrame([(s, k, n * toxic, n * (1 - toxic)) for (s, k), n in some], columns=["stem", "words", "toxic", "clean"]).astype({"stem": object})

    n_all, n_toxic = sample.agg(F.count("*"), F.coalesce(F.sum((F.col("toxic") > 0).cast("int")), F.lit(0))).first()
    base = (n_toxic + 0.5) / (n_all + 1)
    counts = sample.select("text", "toxic").mapInPandas(count, "stem string, words int, toxic long, clean long").groupBy("stem", "words").agg(F.sum("toxic").alias("t"), F.sum("clean").alias("c"))
    share = F.col("t") / (F.col("t") + F.col("c"))
    gain = F.col("t") * F.log(share / base) + F.when(F.col("c") > 0, F.col("c") * F.log((1 - share) / (1 - base))).otherwise(0)
    telling = counts.where((F.col("t") > 0) & (share >= PRECISION) & (gain >= EVIDENCE)).orderBy(gain.desc(), "stem", "words").limit(SIGNS)
    weights = {(r["stem"], r["words"]): (r["t"] + base) / (r["t"] + r["c"] + 1) for r in telling.collect()}
    return ToxicityModel(weights, base / 2, language)


def score_documents(docs: DataFrame, model: ToxicityModel, text: str = "text", out: str = "score") -> DataFrame:
    """Adds the toxicity score (0 to 1) of every whole text as column ``out``. No shuffle."""
    @F.pandas_udf("double")
    def score(columns: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = ToxicityModel(model.weights, model.rest, model.language)
        for column in columns:
            yield pd.Series([scorer.score(t) for t in column], dtype="float64")

    return docs.withColumn(out, score(F.col(text)))


def held_out(key: str = "doc_id"):
    """Whether a document is kept from training: a fixed quarter by the checksum of its key."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 4 == 2, F.lit(False))


def score_toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and verdict of every document; a quarter of the labels is held out."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    scored = score_documents(docs.select("doc_id", "text"), fit(docs, labels.where(~held_out())))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
