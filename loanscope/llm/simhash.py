"""Near-duplicate documents by SimHash fingerprints within a few bits.

Every document gets a 64-bit fingerprint of its word shingles. Distinct
fingerprints are then compared exactly, tile against tile, with numpy's
exclusive-or and bit counts. A tile holds fingerprints whose two halves have
the same numbers of set bits; two tiles whose counts differ by more than the
radius in total cannot hold a pair within it, so they never meet. No pair
within the radius is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from loanscope.llm.components import components
from loanscope.llm.staging import staged

SEED = 42
# Fingerprints that one tile of the fullest pair of half counts holds on
# average; such a pair holds about a fiftieth of random fingerprints.
TILE = 8192
FULLEST_SHARE = 0.02
# Pairs compared at once, so that the arrays stay in the processor's cache.
BLOCK = 1 << 15


def fingerprint(text: str | None, shingle_words: int) -> bytes:
    """The 8-byte fingerprint of one text, most significant bit first.

    Words are separated by ASCII white space, A to Z count as a to z, and a
    text with fewer words than a shingle is one shingle. No words give zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return bytes(8)
    if len(words) < shingle_words:
        words = [b" ".join(words)]
        shingle_words = 1
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    n = len(words) - shingle_words + 1
    hashes = np.frombuffer(b"".join(map(xxh64_digest, shingles, repeat(SEED))), np.uint8)
    hashes = hashes.reshape(n, 8)
    set_bits = np.zeros(64, np.int64)
    for i in range(0, n, 255 * 64):
        bits = np.unpackbits(hashes[i:i + 255 * 64], axis=1)
        whole = len(bits) // 255 * 255  # up to 255 rows fit sums of one byte each
        set_bits += np.add.reduce(bits[:whole].reshape(-1, 255, 64), axis=1, dtype=np.uint8).sum(
            axis=0, dtype=np.int64)
        set_bits += np.add.reduce(bits[whole:], axis=0, dtype=np.uint8)
    return np.packbits(2 * set_bits > n).tobytes()


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a signed 64-bit number) of every row of ``docs``."""
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            packed = b"".join(fingerprint(t, shingle_words) for t in batch["text"])
            yield pd.DataFrame({"doc_id": batch["doc_id"],
                                "fingerprint": np.frombuffer(packed, ">i8").astype(np.int64)})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        rows, f"doc_id {id_type}, fingerprint bigint")


def spanning_links(x: np.ndarray, y: np.ndarray, same: bool, radius: int) -> list[tuple[int, int]]:
    """Links that connect all fingerprints of ``x`` and ``y`` that pairs within ``radius`` connect.

    All pairs are compared, but a pair whose ends are connected already adds no
    link, so a large group of near copies gives a link per member, not per pair.
    """
    group = np.arange(len(x) if same else len(x) + len(y))
    shift = 0 if same else len(x)
    rows, links = max(1, BLOCK // len(y)), []
    bits_x, bits_y = x.view(np.uint64), y.view(np.uint64)  # signed numbers count as absolute values
    for i in range(0, len(x), rows):
        near = np.bitwise_count(np.bitwise_xor.outer(bits_x[i:i + rows], bits_y)) <= radius
        a, b = np.divmod(np.flatnonzero(near), len(y))
        apart = group[a + i] != group[b + shift]
        for p, q in zip((a[apart] + i).tolist(), b[apart].tolist()):
            old, new = group[q + shift], group[p]
            if old != new:
                group[group == old] = new
                links.append((int(x[p]), int(y[q])))
    return links


def near_links(distinct: DataFrame, radius: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints within ``radius`` bits."""
    parts = max(1, round(distinct.count() * FULLEST_SHARE / TILE))
    tiles = (distinct.select("fingerprint",
                             F.bit_count(F.shiftrightunsigned("fingerprint", 32)).alias("high"),
                             F.bit_count(F.expr("fingerprint & 4294967295L")).alias("low"),
                             F.pmod(F.xxhash64("fingerprint"), F.lit(parts)).alias("part"))
             .groupBy("high", "low", "part").agg(F.collect_list("fingerprint").alias("own")))
    # Of two tiles, the one with the smaller counts visits the other, once.
    steps = [(h, l) for h in range(radius + 1) for l in range(-radius, radius + 1)
             if h + abs(l) <= radius and (h, l) >= (0, 0)]
    visits = F.array(*[F.struct((F.col("high") + h).alias("high"), (F.col("low") + l).alias("low"),
                                F.lit((h, l) == (0, 0)).alias("home")) for h, l in steps])
    visitors = (tiles.select(F.col("own").alias("visitor"), F.col("part").alias("from"),
                             F.explode(visits).alias("to"))
                .select("visitor", "from", "to.*",
                        F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
                .where("not home or from <= part"))
    pairs = visitors.join(tiles, ["high", "low", "part"]).select(
        "visitor", "own", F.expr("home and from = part").alias("same"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            links = [link for x, y, same in zip(batch["visitor"], batch["own"], batch["same"])
                     for link in spanning_links(np.asarray(x), np.asarray(y), same, radius)]
            yield pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return pairs.mapInPandas(compare, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Group the rows of ``docs`` whose fingerprints chains of small differences connect.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    ``doc_id``, ``fingerprint`` (signed 64 bits) and ``component_id``, the smallest
    ``doc_id`` reachable over links of at most ``max_bits`` differing bits, one
    row per input row. A null text counts as empty; texts without words share
    fingerprint zero. Rows repeated under one id stay repeated. A null id gets a
    fingerprint and joins a group, but names it only if the group has no other id.
    """
    prints = staged(fingerprints(docs, shingle_words), "fingerprints")
    distinct = staged(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")),
                      "distinct-fingerprints")
    linked = components(near_links(distinct, max_bits))
    rooted = staged(distinct.join(linked, distinct.fingerprint == linked.node, "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("root")), "rooted")
    named = staged(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "named")
    classes = staged(rooted.join(named, "root").select("fingerprint", "component_id"), "classes")
    return prints.join(classes, "fingerprint", "left").select(
        "doc_id", "fingerprint", "component_id")


def keep_one(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, all columns kept.

    The document with the smallest id stays, once if its row is repeated. Rows
    without an id stay only if their group has no id at all.
    """
    groups = near_duplicates(docs, shingle_words, max_bits)
    first = groups.where(F.col("component_id").eqNullSafe(F.col("doc_id"))).select(
        F.col("doc_id").alias("_first")).distinct()
    return docs.join(first, docs["doc_id"].eqNullSafe(first["_first"]), "left_semi").dropDuplicates(
        ["doc_id", "text"])
