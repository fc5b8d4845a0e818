"""Spelling groups against a comparison of all pairs of words. The texts are made up for these tests."""

from __future__ import annotations

import random
import re
from collections import Counter

from loanscope.llm import spelling

DOCS = "doc_id bigint, text string, word string, n string"


def one_edit(a: str, b: str) -> bool:
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1:] == b for i in range(len(a)))


def brute_force(texts, least_count, times):
    n = Counter(w.translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
                for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: c for w, c in n.items() if len(w) >= 6 and c >= least_count}
    near = {w: sorted((v for v in n if one_edit(v, w)), key=lambda v: (-n[v], v)) for w in n}
    form = {w: v[0] if v and n[v[0]] >= times * n[w] else None for w, v in near.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted((w, form[w] or "", root(w), n[w], len(near[w]), n.get(form[w], 0)) for w in n)


def groups(spark, texts, **options):
    table = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], DOCS)
    return sorted((r.word, r.form or "", r.root, r.n, r.n_near, r.form_n or 0)
                  for r in spelling.group_variants(table, **options).collect())


def test_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(spelling, "HELD_WORDS", 50)
    rng, words = random.Random(6), []
    for word in ("aabbaab", "aaaaaa", "señores", "straße", "Abcdefgh", "internationally"):
        for i in range(60):
            bad = list(word)
            for _ in range(i % 3):
                at = rng.randrange(len(bad))
                bad[at:at + 1] = rng.choice([[], ["a"], ["é"], [bad[at], "b"]]) if len(bad) > 1 else bad
            words += ["".join(bad)] * rng.choice([1, 2, 9, 90])
    rng.shuffle(words)
    texts = [", ".join(words[i::7]) for i in range(7)] + [None, "", "×÷ 中文字符中文字符 12", words[0], words[0]]
    expected = brute_force(texts, 2, 3)
    assert groups(spark, texts, least_count=2, times=3) == expected
    assert any(form and root != form for _, form, root, *_ in expected)  # a chain of two


def test_ties_go_to_the_first_word(spark):
    texts = ["letter letter" + " lettes lettea" * 10]
    found = {w: form for w, form, *_ in groups(spark, texts, least_count=1)}
    assert found == {"letter": "lettea", "lettes": "", "lettea": ""}


def test_no_words(spark):
    assert groups(spark, []) == groups(spark, [None, "", "a b c"]) == []
