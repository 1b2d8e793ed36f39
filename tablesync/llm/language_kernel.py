"""Language identification with string kernels.

Two texts are as alike as the share of character n-grams of several lengths that
occur in both (a blended-spectrum presence kernel, normalised by both texts).  Each
text is described by its kernel values with a set of landmark texts, made orthogonal
by the Nyström method, and one ridge regression per language decides.  Kernel values
are products with presence vectors, so whole batches are scored as matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .learning import bounded_sample, probability
from .texts import ngram_presence

NGRAMS = (1, 2, 3)
#: Binary logarithm of the number of hashed n-grams.
BITS = 14
BATCH = 256
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """Landmark presence vectors, scaled, and each language's weights on the landmarks."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray


def fit_languages(
    docs: DataFrame,
    key: Column,
    text: str = "text",
    lang: str = "lang",
    per_language: int = 300,
    landmarks: int = 256,
    ridge: float = 0.01,
) -> LanguageModel:
    """Learn from about ``per_language`` texts of each language, picked by a hash of ``key``.

    Rows with a null language or text are not used.
    """
    sample = bounded_sample(docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull()), lang, key, per_language)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [np.packbits(p).tobytes() for p in ngram_presence(batch.column("text").to_pylist(), NGRAMS, BITS)]
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(packed, pa.binary())], ["lang", "present"])

    rows = (
        sample.select(F.col(lang).alias("lang"), F.col(text).alias("text"))
        .mapInArrow(describe, "lang string, present binary")
        .collect()
    )
    rows.sort(key=lambda r: (r["lang"], bytes(r["present"])))
    languages = sorted({r["lang"] for r in rows})
    if not languages:
        return LanguageModel([], np.zeros((0, 1 << BITS), np.float32), np.zeros((0, 0), np.float32))
    present = np.stack([np.unpackbits(np.frombuffer(r["present"], np.uint8)) for r in rows]).astype(np.float32)
    present /= np.sqrt(present.sum(axis=1, keepdims=True))
    chosen = present[np.random.default_rng(1).permutation(len(rows))[:landmarks]]
    values, vectors = np.linalg.eigh((chosen @ chosen.T).astype(np.float64))
    root = vectors / np.sqrt(np.maximum(values, 1e-6)) @ vectors.T
    features = (present @ chosen.T) @ root
    wanted = np.array([[1.0 if r["lang"] == name else -1.0 for name in languages] for r in rows])
    solved = np.linalg.solve(features.T @ features + ridge * len(rows) / 100 * np.eye(len(chosen)), features.T @ wanted)
    return LanguageModel(languages, chosen, (root @ solved).astype(np.float32))


def predict_languages(docs: DataFrame, model: LanguageModel, columns: list[str], text: str = "text") -> DataFrame:
    """``columns`` of every row with lang_pred and score, the confidence from 0 to 1.

    Texts that are null or have no letter get ``und`` with score 0, as do all texts when
    the model has learned no language.  Whole texts are read, however long.
    """
    folded = model.landmarks.T @ model.weights
    names = np.array([*model.languages, UNKNOWN], dtype=object)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts):
        best, score = np.full(len(texts), len(names) - 1), np.zeros(len(texts))
        lettered = np.array([any(map(str.isalpha, t or "")) for t in texts], dtype=bool)
        for start in range(0, len(texts) if model.languages else 0, BATCH):
            part = slice(start, start + BATCH)
            present = np.stack(list(ngram_presence(texts[part], NGRAMS, BITS))).astype(np.float32)
            margins = present @ folded / np.sqrt(present.sum(axis=1, keepdims=True))
            best[part] = np.where(lettered[part], margins.argmax(axis=1), len(names) - 1)
            score[part] = np.where(lettered[part], probability(4 * margins.max(axis=1)), 0.0)
        return pd.DataFrame({"lang_pred": names[best], "score": score})

    return docs.select(*columns, predict(F.col(text)).alias("_found")).select(*columns, "_found.*")
