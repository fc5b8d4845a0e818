"""Benchmark passages in documents, found by a prefix-filtered join of word shingles.

A benchmark item counts as leaked where a document repeats ``window`` of its
words in a row. A document that holds a window holds all its shingles, so it is
enough to look each window up by one of them: its rarest over all documents. The
shingle's place in the window says where the window would start, the document's
length rules out starts and ends outside it, and the words in between are then
compared.

Documents stay where they are; the benchmark goes to them, in blocks of bounded
size. A usual benchmark is one block.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanscope.llm.staging import staged

# Characters of benchmark text whose windows one broadcast holds, about 100 MB in a worker.
BLOCK_CHARS = 2_000_000
SHINGLE = 2
# Digits, letters and all bytes of other characters than ASCII make words; A to Z count as a to z.
_WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32
                    for c in range(256))

Words = tuple[bytes, ...]
_FOUND = "n_words bigint, spans array<struct<start: bigint, end: bigint>>, items array<{id}>"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_WORD_BYTES).split()


def windows_of(words: list[bytes], window: int) -> Iterator[Words]:
    """All runs of ``window`` words; of fewer words, but not none, the whole."""
    for i in range(max(len(words) - window, 0) + 1 if words else 0):
        yield tuple(words[i:i + window])


def shingles_of(words: Iterable[bytes], size: int) -> Iterator[Words]:
    words = list(words)
    return zip(*(words[i:] for i in range(size)))


def _sizes(windows: Iterable[Words]) -> set[int]:
    """Shingle lengths in use: windows of fewer words than a shingle are one themselves."""
    return {min(SHINGLE, len(w)) for w in windows}


def shingle_counts(docs: DataFrame, wanted: dict[Words, int], sizes: set[int]) -> Counter:
    """How often each shingle of ``wanted`` occurs in all documents, by its number there."""
    known = docs.sparkSession.sparkContext.broadcast(wanted)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        numbers, n = known.value, Counter()
        for batch in batches:
            for text in batch["text"]:
                words = words_of(text)
                for size in sizes:
                    n.update(filter(numbers.__contains__, shingles_of(words, size)))
        yield pd.DataFrame({"shingle": [numbers[s] for s in n], "n": list(n.values())}, dtype="int64")

    counted = docs.select("text").mapInPandas(count, "shingle bigint, n bigint")
    total = counted.groupBy("shingle").agg(F.sum("n").alias("n")).toPandas()  # at most one per shingle
    return Counter(dict(zip(total["shingle"].tolist(), total["n"].tolist())))


def prefixes(windows: Iterable[Words], numbers: dict[Words, int], counts: Counter) -> dict:
    """Per rarest shingle of a window, its places: words before it and length of the window.

    A window with a shingle that no document has can't occur and gets no place.
    """
    places = defaultdict(set)
    for window in windows:
        n, before, rarest = min((counts[numbers[s]], at, s) for at, s in enumerate(
            shingles_of(window, min(SHINGLE, len(window)))))
        if n:
            places[rarest].add((before, len(window)))
    return dict(places)


def find(words: list[bytes], places: dict, windows: dict[Words, tuple], sizes: set[int],
         hit: bytearray) -> set:
    """Mark in ``hit`` the words that lie in windows and return the ids of the windows' items."""
    items = set()
    for size in sizes:
        for at, shingle in enumerate(shingles_of(words, size)):
            for before, length in places.get(shingle, ()):
                start = at - before
                if start >= 0 and start + length <= len(words):
                    ids = windows.get(tuple(words[start:start + length]))
                    if ids is not None:
                        hit[start:start + length] = b"\1" * length
                        items.update(ids)
    return items


def _spans(hit: bytearray) -> list[dict[str, int]]:
    out, at = [], 0
    for marked, run in groupby(hit):
        end = at + sum(1 for _ in run)
        if marked:
            out.append({"start": at, "end": end})
        at = end
    return out


def _search(docs: DataFrame, items: pd.DataFrame, window: int, schema: str, more: bool) -> DataFrame:
    """Add what ``items`` have in common with the documents to what earlier blocks had."""
    windows = defaultdict(set)
    for item_id, text in zip(items["item_id"], items["text"]):
        for w in windows_of(words_of(text), window):
            windows[w] |= set() if pd.isna(item_id) else {item_id}
    sizes = _sizes(windows)
    numbers = {s: i for i, s in enumerate({s for w in windows for s in shingles_of(
        w, min(SHINGLE, len(w)))})}
    places = prefixes(windows, numbers, shingle_counts(docs, numbers, sizes)) if windows else {}
    lookup = docs.sparkSession.sparkContext.broadcast(
        (places, {w: tuple(ids) for w, ids in windows.items()}))

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        places, windows = lookup.value
        for batch in batches:
            out = []
            for text, spans, before in zip(batch["text"], batch["spans"], batch["items"]):
                words = words_of(text)
                hit = bytearray(len(words))
                for s in spans:
                    hit[s["start"]:s["end"]] = b"\1" * (s["end"] - s["start"])
                found = find(words, places, windows, sizes, hit)
                out.append((len(words), _spans(hit) if 1 in hit else [], sorted({*before, *found})))
            found = pd.DataFrame(out, columns=["n_words", "spans", "items"])
            found.insert(0, "doc_id", batch["doc_id"])
            if more:
                found.insert(1, "text", batch["text"])
            yield found

    return docs.mapInPandas(rows, schema.replace("n_words", "text string, n_words", 1) if more else schema)


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Where the documents repeat benchmark items.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and ``text``;
    other columns are ignored. Words are runs of digits, letters and characters
    beyond ASCII, A to Z taken as a to z. An item of fewer words than ``window`` must
    occur whole. Returns one row per row of ``docs``: ``doc_id``, ``n_words``,
    ``spans`` (the leaked words, as starts and ends counted in words) and ``items``
    (ids of the items found, in order). Null and empty texts have no words, repeated
    rows stay repeated, and an item without an id has spans but isn't listed. An empty
    table of documents gives an empty result, an empty benchmark no spans.
    """
    id_types = [t.schema[c].dataType.simpleString() for t, c in ((docs, "doc_id"), (benchmark, "item_id"))]
    schema = f"doc_id {id_types[0]}, {_FOUND.format(id=id_types[1])}"
    items = staged(benchmark.select("item_id", "text").where(F.length("text") > 0).distinct(), "items")
    blocks = -(-(items.agg(F.sum(F.length("text"))).first()[0] or 1) // BLOCK_CHARS)
    found = docs.select("doc_id", "text", F.expr("array()").cast(
        "array<struct<start: bigint, end: bigint>>").alias("spans"),
        F.expr("array()").cast(f"array<{id_types[1]}>").alias("items"))
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toPandas()
        more = block < blocks - 1
        found = _search(found, own, window, schema, more)
        if more:  # one block's windows at a time in memory
            found = staged(found, "leaks")
    return found
