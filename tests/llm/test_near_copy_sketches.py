"""Sketches of shingle sets: no link is lost, and texts that only share passages are not compared."""

from __future__ import annotations

import numpy as np

from tablesync.llm import shingle_groups as groups


def test_sketches_never_rule_out_a_link():
    rng = np.random.default_rng(4)
    ruled_out = links = 0
    for size in [1, 2, 7, 31, 32, 33, 300, 1025] * 12:
        one = np.unique(rng.integers(0, 1 << 63, size, dtype=np.uint64))
        for percent in (50, 80, 85):
            kept = one[rng.random(len(one)) < rng.choice([0.3, 0.9, 1.0])]
            other = np.unique(np.concatenate([kept, rng.integers(0, 1 << 63, int(size * rng.choice([0, 0.1, 0.5])) + 1, dtype=np.uint64)]))
            a, b = (np.frombuffer(groups.parity_sketch(s), np.uint64) for s in (one, other))
            possible = groups.may_link(a[None], np.array([len(one)]), b, len(other), percent)[0]
            assert possible == groups.may_link(b[None], np.array([len(other)]), a, len(one), percent)[0]
            assert possible or not groups.linked(one, other, percent)
            links += groups.linked(one, other, percent)
            ruled_out += not possible
    assert links > 20 and ruled_out > 100


def test_texts_with_a_common_passage_stay_closed(spark, monkeypatch):
    """Made-up documents of one shared passage and many words of their own, and one pair of near copies."""
    passage = " ".join(f"common{k}" for k in range(12))
    texts = [f"{passage} " + " ".join(f"w{doc}x{k}" for k in range(30)) for doc in range(40)]
    texts.append(texts[7] + " end")
    asked, open_groups = [], groups._open_groups

    def counted(asks, *rest):
        asked.append(asks.count())
        return open_groups(asks, *rest)

    monkeypatch.setattr(groups, "_open_groups", counted)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in groups.link_documents(spark, docs).collect()}
    assert found == {doc: 7 if doc == 40 else doc for doc in range(41)}
    assert sum(asked) <= 2


def test_texts_of_other_lengths_are_never_asked(spark, monkeypatch):
    """Made-up documents, each the first or second half of a longer one: half in common is no link."""
    texts = []
    for number in range(10):
        words = [f"w{number}x{k}" for k in range(80)]
        texts += [" ".join(part) for part in (words, words[:40], words[40:])]
    asked, possible_links = [], groups._possible_links

    def counted(asks, *rest):
        asked.append(asks.count())
        return possible_links(asks, *rest)

    monkeypatch.setattr(groups, "_possible_links", counted)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert all(r["component_id"] == r["doc_id"] for r in groups.link_documents(spark, docs).collect())
    assert asked == [0]


def test_only_texts_that_may_link_are_fetched(spark, monkeypatch):
    """Made-up documents without a common word but for one pair of near copies."""
    texts = [" ".join(f"w{doc}x{k}" for k in range(40)) for doc in range(60)]
    texts.append(texts[9] + " end")
    fetched, open_groups = [], groups._open_groups

    def counted(asks, members, texts, *rest):
        fetched.append(texts.count())
        return open_groups(asks, members, texts, *rest)

    monkeypatch.setattr(groups, "_open_groups", counted)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = {r["doc_id"]: r["component_id"] for r in groups.link_documents(spark, docs).collect()}
    assert found == {doc: 9 if doc == 60 else doc for doc in range(61)}
    assert fetched == [2, 0, 0]
