"""Token counts of whole texts by a two-tier lookup on the map side.

The library splits texts at white space before it merges letters, so a text's
tokens are those of its words, one after another. The first tier is a compact
table of the corpus's most frequent words and their token counts, broadcast to
all workers. A word that it lacks is encoded by the library once per worker
and kept in the worker's own cache, the second tier. Words never cross the
network; only bounded summaries of frequent words do.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

# Words in the broadcast table: a few megabytes.
FREQUENT_WORDS = 1 << 16
# Words that a worker caches before it starts a new cache: about 200 MB.
CACHED_WORDS = 1 << 20


class WordCodec:
    """What ``measure`` gives for the token ids of single words, remembered.

    ``tokenizer_file`` is a file of the ``tokenizers`` library whose tokenizer
    drops white space. The library itself encodes every new word, so special
    strings, letter case and odd characters are handled as in whole texts.
    """

    def __init__(self, tokenizer_file: str, measure: Callable[[list[int]], object],
                 frequent: dict[bytes, object] | None = None):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.measure = measure
        self.frequent = frequent or {}
        self.known = dict(self.frequent)

    def learn(self, words: set[bytes]) -> None:
        """Make sure that ``known`` holds all ``words``."""
        if len(self.known) > CACHED_WORDS + len(self.frequent):
            self.known = dict(self.frequent)
        new = list(words.difference(self.known))
        for i in range(0, len(new), 4096):
            part = new[i:i + 4096]
            codes = self.tokenizer.encode_batch_fast([w.decode() for w in part],
                                                     add_special_tokens=False)
            self.known.update((w, self.measure(c.ids)) for w, c in zip(part, codes))

    def texts(self, texts: pd.Series, group: int = 256) -> Iterator[tuple[int, Iterator]]:
        """Per text, in order, its size in UTF-8 bytes and the measures of its words."""
        for i in range(0, len(texts), group):
            raw = [(t or "").encode() for t in texts.iloc[i:i + group]]
            split = [t.split() for t in raw]
            self.learn(set().union(*split))
            for t, words in zip(raw, split):
                yield len(t), map(self.known.__getitem__, words)


@lru_cache(maxsize=1)
def worker_codec(tokenizer_file: str, measure: Callable[[list[int]], object]) -> WordCodec:
    """A codec that lives as long as the worker, so that its later tasks know the words of earlier ones."""
    return WordCodec(tokenizer_file, measure)


def limit_threads() -> None:
    """One thread per worker: Spark already runs one worker per core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"


def _most_frequent(counts: Counter, n: int) -> Counter:
    return Counter(dict(counts.most_common(n))) if len(counts) > n else counts


def frequent_words(docs: DataFrame, n: int = FREQUENT_WORDS) -> list[bytes]:
    """The ``n`` most frequent words of all texts, nearly enough for a cache.

    Each task counts its own words and keeps its ``n`` most frequent ones; the
    tasks' summaries are merged pairwise on the executors, cut to ``n`` each time.
    Which words end up in the table affects speed alone, never a count.
    """
    def summaries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update((text or "").encode().split())
            if len(counts) > 16 * n:
                counts = _most_frequent(counts, 4 * n)
        top = _most_frequent(counts, n)
        yield pd.DataFrame({"words": [list(top)], "counts": [list(top.values())]})

    def merge(a: Counter, b: Counter) -> Counter:
        a.update(b)
        return _most_frequent(a, n)

    def start(total: Counter, row) -> Counter:
        return merge(total, Counter(dict(zip(map(bytes, row.words), row.counts))))

    rows = docs.select("text").mapInPandas(summaries, "words array<binary>, counts array<bigint>")
    return list(rows.rdd.treeAggregate(Counter(), start, merge))


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 2048) -> DataFrame:
    """Size in bytes and tokens of every row's whole text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    ``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit``
    tokens), one row per input row, repeated rows and null ids included. A null
    text counts as empty, with zero tokens.
    """
    limit_threads()
    codec = WordCodec(tokenizer_file, len)
    codec.learn(set(frequent_words(docs)))
    frequent = docs.sparkSession.sparkContext.broadcast(codec.known)

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        limit_threads()
        codec = WordCodec(tokenizer_file, len, frequent.value)
        for batch in batches:
            sizes = [(size, sum(lengths)) for size, lengths in codec.texts(batch["text"])]
            out = pd.DataFrame(sizes, columns=["n_bytes", "n_tokens"], dtype="int64")
            out.insert(0, "doc_id", batch["doc_id"])
            yield out.assign(over_limit=out["n_tokens"] > limit)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        rows, f"doc_id {id_type}, n_bytes bigint, n_tokens bigint, over_limit boolean")
