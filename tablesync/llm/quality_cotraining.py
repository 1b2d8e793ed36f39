"""Document quality by co-training two views.

One classifier sees only the text's content (which character n-grams occur), the other
only the page's metadata: source, language, length and layout.  In each round either one
labels the unlabelled documents it is surest of for the other.  The final score averages
the calibrated log-odds of both.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .learning import bounded_sample, fit_logistic, probability
from .texts import ngram_presence

NGRAMS, BITS = (1, 2, 3), 13
#: Hashed source and language names; the other metadata features are measurements.
NAMES = 32
ROUNDS = 5
BATCH = 256


def content_view(texts: pd.Series) -> np.ndarray:
    """N-gram presence of each text, scaled to length 1."""
    present = np.stack(list(ngram_presence(texts, NGRAMS, BITS))).astype(np.float32)
    return present / np.sqrt(present.sum(axis=1, keepdims=True)) * 4


def page_view(texts: pd.Series, sources: pd.Series, langs: pd.Series) -> np.ndarray:
    """Source, language, length and layout of each document; nulls count as a name of their own."""
    view = np.zeros((len(texts), NAMES + 8), dtype=np.float32)
    for row, (text, *names) in enumerate(zip(texts, sources, langs, strict=True)):
        text = text or ""
        for kind, name in enumerate(names):
            view[row, xxhash.xxh3_64_intdigest(f"{kind}:{name}") % NAMES] += 1
        lines, words = text.split("\n"), text.count(" ") + 1
        size = len(text) + 1
        view[row, NAMES:] = (
            np.log(size) / 5,
            np.log(len(lines)) / 3,
            len(set(lines)) / len(lines),
            np.log1p(size / len(lines)) / 5,
            size / words / 10,
            (text.count("!") + text.count("|") + text.count("*") + text.count("#")) / words,
            text.count(".") / words * 5,
            np.log1p(len(set(text.split()))) / np.log1p(words),
        )
    return view


class QualityModel:
    """Coefficients of both views, each followed by the slope and intercept that calibrate it."""

    def __init__(self, content: np.ndarray, page: np.ndarray, curves: list[np.ndarray]):
        self.content, self.page, self.curves = content, page, curves

    def score(self, content: np.ndarray, page: np.ndarray) -> np.ndarray:
        margins = (content @ self.content[:-1] + self.content[-1], page @ self.page[:-1] + self.page[-1])
        return probability(sum(m * slope + shift for m, (slope, shift) in zip(margins, self.curves, strict=True)) / 2)


def fit_quality(
    docs: DataFrame,
    key: Column,
    quality: str = "quality",
    text: str = "text",
    source: str = "source",
    lang: str = "lang",
    per_label: int = 1000,
    unlabelled: int = 3000,
) -> QualityModel | None:
    """Train on about ``per_label`` rows of each quality (0 or 1) and ``unlabelled`` rows where it is null.

    A third of the labelled rows only calibrates.  None when a quality has too few rows.
    """
    rows = docs.select(
        *(F.col(c).alias(n) for c, n in ((text, "text"), (source, "source"), (lang, "lang"), (quality, "quality"))), key.alias("key")
    )
    known = bounded_sample(rows.where(F.col("quality").isin(0, 1)), "quality", F.col("key"), per_label, "training")
    pool = bounded_sample(rows.where(F.col("quality").isNull()), "quality", F.col("key"), unlabelled, "training")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            frame = batch.to_pandas()
            present = [np.packbits(p).tobytes() for p in ngram_presence(frame["text"], NGRAMS, BITS)]
            pages = [row.tobytes() for row in page_view(frame["text"], frame["source"], frame["lang"])]
            arrays = [pa.array(present, pa.binary()), pa.array(pages, pa.binary()), batch.column("quality").cast(pa.int32())]
            yield pa.RecordBatch.from_arrays(arrays, ["content", "page", "quality"])

    found = known.unionByName(pool).mapInArrow(describe, "content binary, page binary, quality int").collect()
    found.sort(key=lambda r: (xxhash.xxh3_64_intdigest(bytes(r["content"]) + bytes(r["page"])), r["quality"] or 0))
    labels = np.array([-1 if r["quality"] is None else r["quality"] for r in found])
    if min((labels == 0).sum(), (labels == 1).sum()) < 6:
        return None
    content = np.stack([np.unpackbits(np.frombuffer(r["content"], np.uint8)) for r in found]).astype(np.float32)
    content *= 4 / np.sqrt(content.sum(axis=1, keepdims=True))
    views = [content, np.stack([np.frombuffer(r["page"], np.float32) for r in found])]

    held = np.zeros(len(found), dtype=bool)
    held[np.flatnonzero(labels >= 0)[::3]] = True
    taught = [np.where(held, -1, labels) for _ in views]
    step = max(1, int((labels < 0).sum()) // (4 * ROUNDS))
    for _ in range(ROUNDS):
        models = [_fit(view, own) for view, own in zip(views, taught, strict=True)]
        for teacher, pupil in ((0, 1), (1, 0)):
            margin = views[teacher] @ models[teacher][:-1] + models[teacher][-1]
            free = np.flatnonzero((taught[pupil] < 0) & ~held)
            surest = free[np.argsort(-np.abs(margin[free]), kind="stable")[:step]]
            surest = surest[np.abs(margin[surest]) > 1]
            taught[pupil][surest] = margin[surest] > 0
    models = [_fit(view, own) for view, own in zip(views, taught, strict=True)]
    curves = [
        fit_logistic((view[held] @ model[:-1] + model[-1])[:, None], labels[held], 0.1) for view, model in zip(views, models, strict=True)
    ]
    return QualityModel(*models, curves)


def _fit(view: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return fit_logistic(view[labels >= 0], labels[labels >= 0], 1.0)


def score_quality(
    docs: DataFrame, model: QualityModel | None, columns: list[str], text: str = "text", source: str = "source", lang: str = "lang"
) -> DataFrame:
    """``columns`` of every row with its score, the probability of good quality.

    Nulls in text, source or lang are allowed.  Without a model every score is 0.5.
    """

    @F.pandas_udf("double")
    def score(texts, sources, langs):
        scores = np.full(len(texts), 0.5)
        for start in range(0, len(texts) if model else 0, BATCH):
            part = slice(start, start + BATCH)
            scores[part] = model.score(content_view(texts[part]), page_view(texts[part], sources[part], langs[part]))
        return pd.Series(scores)

    return docs.select(*columns, score(text, source, lang).alias("score"))
