"""Find licence notices with a trained classifier of paragraphs.

A softmax regression over sparse word and word-pair features tells licence
families and ordinary text apart. It learns from the families' notices, shortened
at random, and from ordinary paragraphs of the corpus. Held-out ordinary
paragraphs set the confidence below which a paragraph's family is unknown. A
comparison with the family's notices confirms every prediction.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Opening words of notices by which the families are known.
NOTICES = {
    "apache": ["Licensed under the Apache License, Version 2.0",
               "you may not use this file except in compliance with the License",
               "distributed under the License is distributed on an AS IS BASIS"],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, "
            "are permitted provided that the following conditions are met",
            "Released under the BSD License", "Licensed under the BSD 3-Clause License"],
    "cc": ["Licensed under CC BY-NC 4.0", "Licensed under CC BY 4.0", "Licensed under CC BY-SA 4.0",
           "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "gpl": ["This work is licensed under the GNU General Public License, version 3",
            "you can redistribute it and/or modify it under the terms of the GNU General Public "
            "License as published by the Free Software Foundation"],
    "mit": ["Released under the MIT License", "Licensed under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files"],
}
FAMILIES = ["none", *NOTICES]
# Paragraphs of the corpus that the classifier learns from, and documents they come from.
MAX_PARAGRAPHS = 4000
MAX_DOCUMENTS = 2000
VARIANTS = 60
MIN_OVERLAP = 0.6
WORD = re.compile(r"[a-z0-9]+(?:[.+-][a-z0-9]+)*")
LONGEST = max(len(WORD.findall(n.lower())) for notices in NOTICES.values() for n in notices)


def features(paragraph: str) -> set[str]:
    """Distinct lower-case words and pairs of neighbouring words."""
    found = WORD.findall(paragraph.lower())
    return {*found, *map(" ".join, zip(found, found[1:]))}


class Classifier:
    """Softmax regression whose features are those of the notices; others weigh nothing."""

    def __init__(self, ordinary: list[str]):
        pick = random.Random(0)
        self.notices = {f: [features(n) for n in notices] for f, notices in NOTICES.items()}
        names = sorted(set().union(*(s for group in self.notices.values() for s in group)))
        self.index = {name: i for i, name in enumerate(names)}
        rows, labels = [], []
        for label, notices in enumerate(NOTICES.values(), 1):
            for notice in notices:
                parts = notice.split()
                for _ in range(VARIANTS):
                    kept = [w for w in parts if pick.random() > 0.1]
                    around = pick.choice(ordinary).split()[:pick.randrange(12)] if ordinary else []
                    rows.append(" ".join(kept + around))
                    labels.append(label)
        half = len(ordinary) // 2
        rows += [*ordinary[:half], *names, ""]  # a lone word of a notice is no notice
        labels += [0] * (half + len(names) + 1)
        x = np.stack([self._vector(row) for row in rows])
        y = np.eye(len(FAMILIES))[labels]
        self.weights = np.zeros((len(names) + 1, len(FAMILIES)))
        for _ in range(400):
            self.weights -= 2.0 * (x.T @ (self._softmax(x @ self.weights) - y) / len(x)
                                   + 1e-5 * self.weights)
        # Held-out ordinary paragraphs bound how sure a family has to be.
        wrong = [self.chances(row)[1:].max() for row in [*ordinary[half:], ""]
                 if self.confirmed(row) is None]
        self.least = max(0.5, float(np.quantile(wrong, 0.999)) if wrong else 0.5)

    def _vector(self, paragraph: str) -> np.ndarray:
        x = np.zeros(len(self.index) + 1)
        x[[self.index[f] for f in features(paragraph) if f in self.index]] = 1
        x[-1] = 1
        return x

    @staticmethod
    def _softmax(z: np.ndarray) -> np.ndarray:
        e = np.exp(z - z.max(axis=-1, keepdims=True))
        return e / e.sum(axis=-1, keepdims=True)

    def chances(self, paragraph: str) -> np.ndarray:
        at = [self.index[f] for f in features(paragraph) if f in self.index]
        return self._softmax(self.weights[at].sum(axis=0) + self.weights[-1])

    def confirmed(self, paragraph: str) -> str | None:
        """The family whose notice the paragraph contains most of, if enough."""
        own = features(paragraph)
        share, family = max((len(own & n) / len(n), f) for f, ns in self.notices.items() for n in ns)
        return family if share >= MIN_OVERLAP else None

    def family(self, paragraph: str) -> tuple[str, float] | None:
        """Family and confidence of a paragraph with a notice, ``unknown`` if they disagree."""
        chances = self.chances(paragraph)
        best = int(chances.argmax())
        if not best:
            return None
        own = features(paragraph)
        overlap = max(len(own & n) / len(n) for n in self.notices[FAMILIES[best]])
        sure = chances[best] >= self.least and overlap >= MIN_OVERLAP
        return (FAMILIES[best] if sure else "unknown"), float(chances[best])


    def overlap(self, paragraph: str) -> float:
        """The largest share of a notice that the paragraph contains."""
        own = features(paragraph)
        return max(len(own & n) / len(n) for notices in self.notices.values() for n in notices)

    def find(self, text: str) -> dict[int, tuple[str, float]]:
        """First line, family and confidence of every notice, be it one line or wrapped.

        Neighbouring lines are joined where that gives more of a notice than each line
        alone. Marks of comments are no words, and a line without words ends a paragraph.
        """
        lines = text.split("\n")
        found = {i: f for i, line in enumerate(lines) if (f := self.family(line))}
        if len(lines) == 1 or self.confirmed(text) is None:  # no part holds more than the whole
            return found
        sizes = [len(WORD.findall(line.lower())) for line in lines]

        def stop(start: int) -> int:
            """End of the lines in which a notice that begins in line ``start`` ends."""
            end, n = start + 1, 0
            while end < len(lines) and n < LONGEST and sizes[end] and not sure(end):
                n += sizes[end]
                end += 1
            return end

        def sure(i: int) -> bool:
            return i in found and found[i][0] != "unknown"

        at = 0
        while at < len(lines):
            start, at = at, at + 1
            end = stop(start)
            if not sizes[start] or end == start + 1:
                continue
            share = self.overlap(" ".join(lines[start:end]))
            if share < MIN_OVERLAP:
                continue
            if not sure(start):  # the notice may begin in a later line
                shares = {i: self.overlap(" ".join(lines[i:stop(i)])) for i in range(start, end)}
                start = max(shares, key=lambda i: (shares[i], i))
                share, end = shares[start], stop(start)
            while end > start + 1 and self.overlap(" ".join(lines[start:end - 1])) >= share:
                end -= 1
            whole = self.family(" ".join(lines[start:end]))
            if end > start + 1 and whole and whole[0] != "unknown":
                for i in range(start, end):
                    found.pop(i, None)
                found[start] = whole
                at = end
        return dict(sorted(found.items()))


def scan(docs: DataFrame) -> DataFrame:
    """Licence notices in every row's whole text, in single lines and wrapped over several.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id`` and
    ``notices``, an array of (first ``line`` from 0, ``family``, ``confidence``), one row per input
    row. A null or empty text has none; an empty table gives an empty result.
    """
    share = min(1.0, MAX_DOCUMENTS / max(1, docs.count()))
    known = re.compile("licen[sc]e|permission is|redistribut", re.I)
    sample = (docs.sample(share, seed=2).select(F.explode(F.split("text", "\n")).alias("p"))
              .distinct().orderBy(F.xxhash64("p")).limit(MAX_PARAGRAPHS).collect())
    model = docs.sparkSession.sparkContext.broadcast(
        Classifier([r.p for r in sample if not known.search(r.p)]))

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = [[{"line": i, "family": f[0], "confidence": f[1]}
                    for i, f in model.value.find(text or "").items()] for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "notices": out})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        rows, f"doc_id {id_type}, notices array<struct<line:int, family:string, confidence:double>>")
