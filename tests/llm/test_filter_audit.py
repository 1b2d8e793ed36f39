"""The filter audit against applying the filters one after another."""

from __future__ import annotations

import random
import re
from itertools import permutations

from tablesync.llm import text_tries
from tablesync.llm.filter_audit import audit_filters

DOCS = "doc_id long, text string, source string, part string"
LABELS = "doc_id long, quality int, toxic int"


def plain(docs, labels):
    """Apply the filters in every order, document by document."""
    seen, failing = {}, {}
    for place, (number, text, source, _) in enumerate(docs):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
            "E": number is not None and any(n is not None and n < number and (t or "") == text for n, t, _, _ in docs),
        }
        failing[place] = {f for f, failed in fails.items() if failed}
    for part in {source or "" for _, _, source, _ in docs}:
        rows = [(failing[p], labels.get(d[0], (0, 0))) for p, d in enumerate(docs) if (d[2] or "") == part]
        sums = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = rows
            for step, f in enumerate(order, 1):
                gone = [r for r in left if f in r[0]]
                left = [r for r in left if f not in r[0]]
                sums[f] += len(gone)
                seen[part, "".join(order), step] = [
                    len(left), len(gone), sum(f in r[0] for r in rows) - len(gone), sum(r[0] == {f} for r in rows),
                    sum(r[1][0] == 1 for r in gone), sum(r[1][1] == 1 for r in gone),
                ]
        for (p, order, step), values in seen.items():
            if p == part:
                values.append(sums[order[step - 1]])
    return {key + tuple(values) for key, values in seen.items()}


def test_audit_equals_applying_filters_one_by_one(spark, monkeypatch):
    monkeypatch.setattr(text_tries, "HELD_BYTES", 3000)
    rng = random.Random(1)
    words = [f"word{k}" for k in range(400)]
    texts = [" ".join(rng.choice(words) for _ in range(rng.choice([5, 49, 50, 60, 300]))) for _ in range(60)]
    texts += [t + rng.choice([" #", " %", " X" * 30, "\v", ""]) for t in texts] + texts[:30] + ["same opening " * 300 + str(k % 5) for k in range(20)]
    texts += [None, "", " ", "é" * 10, None, "Ü", "\n"] + ["hot text"] * 60
    docs = [(k * 7 % 1009, t, rng.choice(["a", "b", "", None]), "clash") for k, t in enumerate(texts)]
    docs += [(None, "hot text", "a", None), (None, texts[0], "a", None), docs[3], (docs[4][0], texts[5], "b", None)]
    labels = [(k, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for k in range(0, 1009, 2)]
    found = audit_filters(spark.createDataFrame(docs, DOCS).repartition(3), spark.createDataFrame(labels, LABELS)).collect()
    assert {tuple(r) for r in found} == plain(docs, {k: (q, t) for k, q, t in labels})
    assert len(found) == 3 * 120 * 5


def test_audit_of_an_empty_table(spark):
    assert audit_filters(spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS)).count() == 0


def test_trie_holds_the_smallest_entry_of_every_text():
    rng = random.Random(2)
    trie, least = text_tries.TextTrie(), {}
    for k in range(3000):
        text = "".join(rng.choice("abé") for _ in range(rng.randrange(9))).encode()
        entry = (rng.randrange(1000), k)
        trie.insert(text, entry)
        least[text] = min(entry, least.get(text, entry))
    assert dict(trie.texts()) == least
