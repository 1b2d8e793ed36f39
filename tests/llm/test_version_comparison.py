"""Versions of a text are compared in one go, with the results of the single functions."""

from __future__ import annotations

import pandas as pd

from tablesync.llm import paragraph_sketch as sketch


def test_versions_are_cut_once_and_compared_with_few_tables(monkeypatch):
    """Made-up texts: long ones with little in common, an edit of each, and empty ones."""
    texts = pd.Series(["\n".join(f"text {n} has line {k}" for k in range(40 * n)) for n in range(12)])
    edited = texts.str.replace("line 7", "row 7")
    other = texts.shift(-1).fillna("")
    single = [sketch.fingerprint.func(texts), sketch.fingerprint.func(edited), sketch.likeness.func(texts, edited), sketch.likeness.func(texts, other)]

    cut, sizes, digests, tables = [], [], sketch.paragraph_digests, sketch.Tables

    def counted_digests(some):
        cut.append(len(some))
        return digests(some)

    def counted_tables(rows, cells):
        sizes.append(rows)
        return tables(rows, cells)

    monkeypatch.setattr(sketch, "paragraph_digests", counted_digests)
    monkeypatch.setattr(sketch, "Tables", counted_tables)
    found = sketch.compare_versions.func(texts, edited, other)
    assert [found[c].tolist() for c in found.columns] == [s.tolist() for s in single]
    assert cut == [12, 12, 12]
    # one table for each fingerprint, and about two for each comparison
    assert sum(sizes) <= 6.5 * 12
