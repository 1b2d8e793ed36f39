"""Toxicity scores from a weighted lexicon.

Texts are folded first: letters of other scripts that look Latin, digits and signs that
stand for letters, and letter case no longer disguise a word.  An Aho-Corasick automaton
finds lexicon terms at word starts in one pass; an exception phrase is a longer match that
counts nothing.  The weights found are divided by the text's length and turned into a
probability.  The lexicon, its weights and the probability curve are learned from labels.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .learning import bounded_sample, fit_logistic, probability

#: Cyrillic and Greek letters that look like Latin ones.
HOMOGLYPHS = dict(zip("абвгеёзикмнорстухіјѕԁԛԝһӏαβγεικνορτυχω", "abbreezukmhopctyxijsdqwhlabyeikvoptuxw", strict=True))
#: Digits and signs that stand for letters.
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s"}
#: Harmless phrases that hold a term of the lexicon.
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "clown fish", "class clown", "sore loser")
#: Lengths of the word beginnings that can become lexicon terms; shorter words count whole, with the space after them.
STEMS = range(4, 13)
#: Scores from here on count as toxic.
TOXIC_FROM = 0.7


class _Fold(dict):
    """Translation table that works out each character once."""

    def __missing__(self, code: int) -> str:
        char = unicodedata.normalize("NFKC", chr(code)).lower()[:1]
        char = SUBSTITUTES.get(char) or HOMOGLYPHS.get(char) or char
        folded = char if char.isalpha() else "" if unicodedata.combining(chr(code)) or code in (0x200B, 0xAD) else " "
        self[code] = folded
        return folded


_FOLD = _Fold()


def fold(text: str | None) -> str:
    """The text as lower-case words between single or more spaces, disguises undone."""
    return f" {(text or '').translate(_FOLD)} "


@dataclass
class Lexicon:
    """Term weights, harmless phrases, and the curve from weight per hundred words to probability."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    slope: float = 1.0
    intercept: float = -3.0
    _automaton: object = field(default=None, repr=False, compare=False)

    def __getstate__(self):
        return self.__dict__ | {"_automaton": None}

    def density(self, text: str | None) -> float:
        """Logarithm of one plus the weight found per hundred words."""
        if self._automaton is None:
            self._automaton = ahocorasick.Automaton()
            for term, weight in self.weights.items():
                self._automaton.add_word(f" {term}", weight)
            for phrase in self.exceptions:
                self._automaton.add_word(f" {phrase.replace(' ', '  ')}", 0.0)
            self._automaton.make_automaton()
        folded = fold(text)
        # two spaces between words, so that one match can end and the next begin there
        spaced = folded.replace(" ", "  ")
        total = sum(weight for _, weight in self._automaton.iter_long(spaced)) if len(self._automaton) else 0.0
        return float(np.log1p(100 * total / (folded.count(" ") + 20)))


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every word beginning the number of toxic and of all texts that have it, within this task."""
    toxic, every = Counter(), Counter()
    for batch in batches:
        for text, label in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
            words = set(fold(text).split())
            terms = {word[:n] for word in words for n in STEMS if n <= len(word)}
            terms |= {f"{word} " for word in words if len(word) < STEMS.start}
            every.update(terms)
            if label:
                toxic.update(terms)
    terms = list(every)
    yield pa.RecordBatch.from_arrays(
        [pa.array(terms, pa.string()), pa.array([toxic[t] for t in terms], pa.int64()), pa.array([every[t] for t in terms], pa.int64())],
        ["term", "toxic", "texts"],
    )


def learn_lexicon(
    labelled: DataFrame,
    key: Column,
    text: str = "text",
    toxic: str = "toxic",
    per_label: int = 4000,
    least_evidence: float = 18.0,
    terms: int = 5000,
) -> Lexicon:
    """Learn terms and weights from about ``per_label`` rows of each label (0 or 1).

    A term is in more than twice as large a share of toxic texts as of others, however many
    there are of each.  It needs a log-likelihood ratio of ``least_evidence`` for its tie with toxic texts,
    and a fiftieth of the strongest term's, which keeps out words that merely stand beside
    toxic ones; at most ``terms`` are kept, the best first.  Rows with a null label are not used.
    """
    rows = labelled.where(F.col(toxic).isin(0, 1)).select(F.col(text).alias("text"), F.col(toxic).alias("toxic"), key.alias("key"))
    sample = bounded_sample(rows, "toxic", F.col("key"), per_label).select("text", "toxic")
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    bad, good = sizes.get(1, 0), sizes.get(0, 0)
    if not bad or not good:
        return Lexicon({})
    a, n = F.col("toxic"), F.col("texts")
    more_often = a / bad > 2 * (n - a) / good
    expected = n * (bad / (bad + good))
    ratio = 2 * (a * F.log(a / expected) + F.when(n > a, (n - a) * F.log((n - a) / (n - expected))).otherwise(0.0))
    found = (
        sample.mapInArrow(_term_counts, "term string, toxic long, texts long")
        .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts"))
        .where((a > 2) & more_often)
        .withColumn("evidence", ratio)
        .where(F.col("evidence") >= least_evidence)
        .orderBy(F.col("evidence").desc(), "term").limit(terms).collect()
    )
    weights: dict[str, float] = {}
    found = [r for r in found if r["evidence"] * 50 >= found[0]["evidence"]]
    for row in sorted(found, key=lambda r: (len(r["term"]), r["term"])):
        clean = row["texts"] - row["toxic"]
        weight = float(np.log((row["toxic"] + 0.5) / (bad + 1)) - np.log((clean + 0.5) / (good + 1)))
        # a longer term that says no more than a beginning of it is left out
        shorter = max((weights.get(row["term"][:k], 0.0) for k in range(4, len(row["term"]))), default=0.0)
        if weight > shorter + 0.5:
            weights[row["term"]] = weight
    lexicon = Lexicon(weights)

    @F.pandas_udf("double")
    def density(texts):
        return texts.map(lexicon.density, na_action=None).astype(float)

    points = np.array(sample.select(density("text"), "toxic").collect(), dtype=float)
    balance = np.where(points[:, 1] > 0, 0.5 / bad, 0.5 / good) * len(points)
    lexicon.slope, lexicon.intercept = map(float, fit_logistic(points[:, :1], points[:, 1], 0.1, balance))
    return lexicon


def score_toxicity(docs: DataFrame, lexicon: Lexicon, columns: list[str], text: str = "text") -> DataFrame:
    """``columns`` of every row with its score, the probability that the text is toxic.

    Null and empty texts get the score of a text without a hit.  Whole texts are read.
    """

    @F.pandas_udf("double")
    def score(texts):
        found = np.array([lexicon.density(t) for t in texts], dtype=float)
        return pd.Series(probability(lexicon.slope * found + lexicon.intercept))

    return docs.select(*columns, score(F.col(text)).alias("score"))
