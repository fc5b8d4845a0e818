"""Language-model scores against a plain model with dictionaries."""

from __future__ import annotations

import math
import random
import tracemalloc
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from loanscope.llm import katz


def _plain(texts, held_out):
    """(tokens, known tokens, base score, score) of each text."""
    split = [[b" ", *(t or "").encode().lower().split(), b"\n"] for t in texts]
    train = [t for t, held in zip(split, held_out) if not held]
    words = Counter(w for t in train for w in t[1:])
    pairs = Counter(p for t in train for p in zip(t, t[1:]))
    total = sum(words.values())

    def keep(counts):
        found = Counter(counts.values())
        factors = katz.discounts([found[r] for r in range(1, katz.MAX_DISCOUNTED + 2)])
        return {x: n * (factors[n] if n < len(factors) else 1) for x, n in counts.items()}

    kept_words, kept_pairs, after = keep(words), keep(pairs), defaultdict(list)
    p = {w: k / (total + 0.5) for w, k in kept_words.items()}
    unknown = 1 - sum(p.values())
    for a, b in pairs:
        after[a].append(b)

    def chance(a, b):
        size = sum(pairs[a, w] for w in after.get(a, ())) + 0.5
        if (a, b) in pairs:
            return kept_pairs[a, b] / size
        left = 1 - sum(kept_pairs[a, w] for w in after.get(a, ())) / size
        return left / (1 - sum(p[w] for w in after.get(a, ()))) * p.get(b, unknown)

    for t in split:
        yield (len(t) - 1, sum(w in words for w in t[1:]),
               sum(math.log10((words[w] + 0.1) / (total + 0.1 * (len(words) + 1))) for w in t[1:]),
               sum(math.log10(chance(a, b)) for a, b in zip(t, t[1:])))


@pytest.mark.parametrize("chunk, block", [(katz.CHUNK_TOKENS, katz.BLOCK_TOKENS), (50, 300)])
def test_scores_equal_a_plain_model(spark, monkeypatch, chunk, block):
    monkeypatch.setattr(katz, "CHUNK_TOKENS", chunk)
    monkeypatch.setattr(katz, "BLOCK_TOKENS", block)
    pick = random.Random(3)
    texts = [" ".join(pick.choice("aaaaBbbcdefghijklmno") for _ in range(pick.randrange(40))) for _ in range(80)]
    texts += [None, "", "Ünï \t ünï\x0bB", "never seen before", texts[0], texts[0]]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)],
                                 "doc_id int, text string, row string").repartition(3)
    found = {r["doc_id"]: r for r in katz.score(docs, F.col("doc_id") % 4 == 3).collect()}
    for i, expected in enumerate(_plain(texts, [i % 4 == 3 for i in range(len(texts))])):
        assert (found[i]["n_tokens"], found[i]["n_known"]) == expected[:2]
        assert (found[i]["base_score"], found[i]["score"]) == pytest.approx(expected[2:])


def test_no_texts_have_no_scores(spark):
    assert katz.score(spark.createDataFrame([], "doc_id int, text string"), F.lit(False)).collect() == []


def test_a_full_chunk_and_a_full_block_need_little_memory():
    pick = np.random.default_rng(1)

    def peak(work) -> float:
        tracemalloc.start()
        try:
            work()
            return tracemalloc.get_traced_memory()[1] / 1e6
        finally:
            tracemalloc.stop()

    n = katz.CHUNK_TOKENS
    tokens = pick.integers(2, n // 4, n, dtype=np.int32)
    tokens[0], tokens[-1] = katz.START, katz.END
    row = SimpleNamespace(tokens=tokens.tobytes(), held_out=[False],
                          words=pick.integers(0, 1 << 63, n // 4, dtype=np.uint64).tobytes())
    assert peak(lambda: list(katz.Chunk(row).questions())) < 120
    part = katz.BLOCK_TOKENS // 8
    block = pd.DataFrame([(i, "pair", 0, pick.integers(0, 1 << 63, part, dtype=np.uint64).tobytes(),
                           np.ones(part, np.int64).tobytes()) for i in range(8)],
                         columns=["chunk", "kind", "block", "hashes", "counts"])
    assert peak(lambda: katz._add_up(block)) < 200
