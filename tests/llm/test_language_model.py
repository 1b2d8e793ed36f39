"""Word counts and the recurrent model's likelihoods against plain versions."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tablesync.llm import language_model, recurrent_model
from tablesync.llm.recurrent_model import STATE, RecurrentModel

SCHEMA = "doc_id long, text string, score string, n string"


def words_of(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lower) + [""]


def score(spark, rows, **options):
    docs = spark.createDataFrame(rows, SCHEMA)
    held = F.coalesce(F.col("doc_id") % 7 == 2, F.lit(False))
    return language_model.score_documents(spark, docs, held, ["doc_id"], F.col("doc_id")).collect()


def test_counts_and_gain_over_word_counts(spark, monkeypatch):
    monkeypatch.setattr(language_model, "MODEL_WORDS", 40)
    monkeypatch.setattr(language_model, "HELD_WORDS", 60)
    rng = random.Random(3)
    tongues = [[f"{c}{k}" for k in range(40)] for c in "abÀ"]
    texts = [" ".join(rng.choice(rng.choice([tongue, tongue[:5]])) for _ in range(rng.choice([3, 80, 200]))) for tongue in tongues * 150]
    texts += [None, "", "  A1\x0bb1\x1cx  ", "new words only", "a1 " * 5000, "w" * 100_000, "À1 b1", texts[0], texts[0]]
    rows = [(k, t, "clash", None) for k, t in enumerate(texts)] + [(None, "a1 a2", None, None), (5, texts[5], None, None)]
    found = score(spark, rows)
    counts = Counter(w for k, t, _, _ in rows if k is None or k % 7 != 2 for w in words_of(t))
    tokens, distinct = sum(counts.values()), len(counts)
    expected = sorted(
        (k if k is not None else -1, len(words_of(t)), sum(counts[w] > 0 for w in words_of(t)), tokens,
         round(sum(math.log10((counts[w] + 1) / (tokens + distinct + 1)) for w in words_of(t)), 5))
        for k, t, _, _ in rows
    )
    got = sorted((r[0] if r[0] is not None else -1, r["n_tokens"], r["n_known"], r["train_tokens"], round(r["base_score"], 5)) for r in found)
    assert got == expected
    assert all(r["score"] < 0 for r in found)
    held = [r for r in found if r[0] is not None and r[0] % 7 == 2 and r[0] < 450]
    assert sum(r["score"] for r in held) > 0.9 * sum(r["base_score"] for r in held)


def test_words_of_many_texts_cut_in_groups(monkeypatch):
    rng = random.Random(8)
    texts = [rng.choice([None, "", " É a\tB  c ", "x" * 50, "Ab " * rng.randrange(30)]) for _ in range(500)]
    monkeypatch.setattr(language_model, "SPLIT_TEXTS", 7)
    held = ["", "a", "ab"]
    places, lengths, rest = language_model.Vocabulary(held, [1, 1, 1], 3, 3).encode(pa.array(texts, pa.string()))
    words = [w for t in texts for w in words_of(t)]
    assert places.tolist() == [held.index(w) if w in held else -1 for w in words]
    assert lengths.tolist() == [len(words_of(t)) for t in texts] and rest.to_pylist() == [w for w in words if w not in held]


def test_every_training_text_is_a_lesson(spark, tmp_path):
    """Made-up texts, more than a small sample would hold."""
    training = spark.range(6000).select(F.concat(F.lit("a b "), F.col("id") % 9).alias("text"), F.xxhash64("id").alias("luck"))
    vocabulary = language_model.Vocabulary(["", "a", "b"], [6000, 6000, 6000], 24000, 12)
    language_model.fit(spark, training, vocabulary, str(tmp_path))
    assert spark.read.parquet(f"{tmp_path}/lessons").count() == 6000


def test_without_training_texts_every_word_is_unknown(spark):
    assert score(spark, []) == []
    [row] = score(spark, [(2, "a b", None, None)])
    assert math.isfinite(row["score"]) and row["score"] <= 0
    assert row.asDict() | {"score": 0} == {"doc_id": 2, "n_tokens": 3, "n_known": 0, "train_tokens": 0, "base_score": 0.0, "score": 0}


def test_whole_documents_are_read_word_by_word():
    """Windows and lanes change nothing: one word at a time gives the same likelihood, and shares add up to one."""
    rng = np.random.default_rng(1)
    model = RecurrentModel.from_counts(rng.integers(1, 50, 30).astype(float), 5)
    model.flat += rng.normal(size=model.flat.size).astype(np.float32) * 0.3
    inputs, recur, classes, class_bias, words, word_bias = model.parts
    lengths = np.array([1, 300, 7, 70, 2])
    docs = rng.integers(0, 30, lengths.sum())

    def shares(state):
        kinds = np.exp(state @ classes + class_bias)
        each = np.exp(words @ state + word_bias)
        return kinds[model.class_of] / kinds.sum() * each / np.add.reduceat(each, model.borders[:-1])[model.class_of]

    expected = []
    for doc in np.split(docs, np.cumsum(lengths)[:-1]):
        state, total = np.zeros(STATE), 0.0
        for word in doc:
            share = shares(state)
            assert abs(share.sum() - 1) < 1e-4
            total += math.log(share[word])
            own, back = inputs[word], state @ recur
            keep, reset = np.split(1 / (1 + np.exp(-(own + back)[: 2 * STATE])), 2)
            state = (1 - keep) * np.tanh(own[2 * STATE :] + reset * back[2 * STATE :]) + keep * state
        expected.append(total)
    assert np.allclose(model.score(docs, lengths), expected, rtol=1e-4)


def test_slope_of_the_loss():
    rng = np.random.default_rng(2)
    model = RecurrentModel.from_counts(np.array([9, 5, 4, 3, 2, 2, 1, 7.0]), 3)
    model = RecurrentModel(model.borders, model.flat + rng.normal(size=model.flat.size) * 0.2)
    grid, fresh = rng.integers(-1, 8, (6, 3)), np.zeros((6, 3), dtype=bool)
    fresh[0], fresh[3, 1] = True, True

    def loss():
        states, _, _ = model._read(np.zeros((3, STATE)), np.maximum(grid, 0), fresh)
        return -model.log_probabilities(states[grid >= 0].astype(float), grid[grid >= 0]).sum() / 3

    slope, _ = model._slope(np.zeros((3, STATE)), grid, fresh)
    for place in rng.choice(model.flat.size, 20):
        kept = model.flat[place]
        model.flat[place] = kept + 0.01
        above = loss()
        model.flat[place] = kept - 0.01
        assert abs((above - loss()) / 0.02 - slope[place]) < 1e-3
        model.flat[place] = kept


def test_documents_are_scored_a_stretch_of_words_at_a_time(monkeypatch):
    rng = np.random.default_rng(4)
    model = RecurrentModel.from_counts(np.array([9, 5, 4, 3, 2, 2, 1, 7.0]), 3)
    lengths = rng.integers(1, 60, 200)
    words = rng.integers(0, 8, lengths.sum()).astype(np.int32)
    held, deal = [], recurrent_model._lanes
    monkeypatch.setattr(recurrent_model, "SCORING_WORDS", 500, raising=False)
    monkeypatch.setattr(recurrent_model, "_lanes", lambda words, *rest: held.append(len(words)) or deal(words, *rest))
    found = model.score(words, lengths)
    assert sum(held) == len(words) and max(held) < 500 + lengths.max()
    alone = [model.score(part, np.array([len(part)]))[0] for part in np.split(words, np.cumsum(lengths)[:-1])]
    np.testing.assert_allclose(found, alone, rtol=1e-4)
