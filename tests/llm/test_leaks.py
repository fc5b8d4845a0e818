"""Benchmark passages in documents against a search of every place. All texts are made up for these tests."""

from __future__ import annotations

import random
import re

import pytest

from loanscope.llm import leaks

ITEMS = "item_id bigint, text string, doc_id string"  # the last column's name is also one of the documents
DOCS = "doc_id bigint, text string, items string, spans string"


def brute_force(text, items, window):
    """Marked places and ids, by comparing each item window with each place of the text."""
    def words(t):
        t = "".join(c.lower() if c.isascii() else c for c in t or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", t)

    own, hit, ids = words(text), set(), set()
    for item_id, item in items:
        item = words(item)
        length = min(window, len(item))
        for i in range(len(item) - length + 1) if item else ():
            for at in range(len(own) - length + 1):
                if own[at:at + length] == item[i:i + length]:
                    hit |= set(range(at, at + length))
                    ids |= {item_id} - {None}
    return len(own), hit, sorted(ids)


@pytest.fixture(scope="module")
def tables():
    rng = random.Random(5)
    some = [rng.choice(["the", "of", "Été", "a1", "x", "día", "rare", "Word"]) for _ in range(600)]
    items = [(1, " ".join(some[:12])), (2, "the of"), (3, "Nowhere"), (4, None), (5, ""), (6, "?!"),
             (7, " ".join(some[100:104])), (7, " ".join(some[200:208])), (None, " ".join(some[300:306])),
             (8, " ".join(some[:12])), (8, " ".join(some[:12]))]
    docs = [(1, " ".join(some)), (2, ", ".join(some[3:11]).upper()), (3, None), (4, ""), (5, "..."),
            (6, "the"), (6, "the"), (None, " ".join(some[298:310])), (7, "été été THE-OF"),
            (8, " ".join(some[:12] * 400))]
    return docs, items


@pytest.mark.parametrize("block_chars", [leaks.BLOCK_CHARS, 60])
def test_leaks_equal_a_search_of_every_place(spark, tables, monkeypatch, block_chars):
    monkeypatch.setattr(leaks, "BLOCK_CHARS", block_chars)  # the small one makes several blocks
    docs, items = tables
    found = leaks.find_leaks(spark.createDataFrame([(*d, "x", "y") for d in docs], DOCS),
                             spark.createDataFrame([(*i, "z") for i in items], ITEMS), window=5).collect()
    got = sorted((repr(r.doc_id), r.n_words, [(s.start, s.end) for s in r.spans], r.items) for r in found)
    expected = []
    for doc_id, text in docs:
        n, hit, ids = brute_force(text, items, 5)
        edges = sorted(i for i in range(n + 1) if (i in hit) != (i - 1 in hit))
        expected.append((repr(doc_id), n, list(zip(edges[::2], edges[1::2])), ids))
    assert got == sorted(expected)
    assert sum(bool(spans) for _, _, spans, _ in got) > 3


def test_empty_tables(spark, tables):
    docs = spark.createDataFrame([(*d, "x", "y") for d in tables[0]], DOCS)
    items = spark.createDataFrame([], ITEMS)
    assert all(r.spans == r["items"] == [] for r in leaks.find_leaks(docs, items).collect())
    assert leaks.find_leaks(docs.limit(0), items).count() == 0
