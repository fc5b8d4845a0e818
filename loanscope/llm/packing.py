"""Pack token sequences of limited length as full as they get, by minimum bin slack.

Documents become pieces of at most ``capacity`` tokens. How pieces combine
depends on their lengths alone, and there are at most ``capacity`` of those, so
the driver plans over a table of counts per length whose size does not depend
on the corpus. For each sequence it takes the longest piece left and finds, by a
subset-sum table of bits, the combination of the lengths still available that
fills the rest best; the same combination is taken as often as the counts
allow. Executors then number the pieces of each length and look up their places.
"""

from __future__ import annotations

import zlib
from array import array
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanscope.llm.staging import staged
from loanscope.llm.tokens import limit_threads, worker_codec

CAPACITY = 2048
# Pieces of one length are numbered in so many independent groups.
GROUPS = 256


def packed_ids(ids: list[int]) -> bytes:
    """Token ids as 32-bit numbers, in the machine's (little-endian) order."""
    return array("I", ids).tobytes()


def pieces(docs: DataFrame, tokenizer_file: str, end_id: int = 0,
           capacity: int = CAPACITY) -> DataFrame:
    """Cut every document's token ids, closed by ``end_id``, into pieces of ``capacity``.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids before the piece),
    ``length`` and ``ids_crc32``, the checksum of the piece's ids as little-endian
    32-bit numbers. A null text counts as empty and holds the closing id alone.
    """
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        limit_threads()
        codec, close = worker_codec(tokenizer_file, packed_ids), packed_ids([end_id])
        step = 4 * capacity
        for batch in batches:
            out = []
            for doc, (_, words) in zip(batch["doc_id"], codec.texts(batch["text"])):
                ids = b"".join(words) + close
                out += [(doc, i // step, i // 4, min(step, len(ids) - i) // 4,
                         zlib.crc32(ids[i:i + step])) for i in range(0, len(ids), step)]
            yield pd.DataFrame(out, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        rows, f"doc_id {id_type}, piece int, start bigint, length bigint, ids_crc32 bigint")


def fullest(counts: Counter, lengths: list[int], room: int) -> Counter:
    """The combination of available ``lengths`` (falling) with the largest sum up to ``room``.

    Bit ``s`` of ``sums`` says that some combination adds up to ``s``. The table
    after each length is kept, to walk back from the best sum to its parts.
    """
    mask, sums, steps = (2 << room) - 1, 1, []
    for length in lengths:
        if length > room:
            continue
        before = sums
        for _ in range(min(counts[length], room // length)):
            more = (sums | sums << length) & mask
            if more == sums:
                break
            sums = more
        if sums != before:
            steps.append((length, before))
        if sums >> room & 1:
            break
    best, taken = sums.bit_length() - 1, Counter()
    for length, before in reversed(steps):
        while not before >> best & 1:
            best -= length
            taken[length] += 1
    return taken


def plan(counts: dict[int, int], capacity: int) -> list[tuple[Counter, int]]:
    """Combinations of lengths, each with how many sequences use it, until no piece is left."""
    left, out = Counter(counts), []
    while left:
        lengths = sorted(left, reverse=True)
        longest = lengths[0]
        left[longest] -= 1
        taken = fullest(left, lengths, capacity - longest)
        left[longest] += 1
        taken[longest] += 1
        times = min(left[length] // n for length, n in taken.items())
        out.append((taken, times))
        for length, n in taken.items():
            left[length] -= n * times
            if not left[length]:
                del left[length]
    return out


def places(combinations: list[tuple[Counter, int]]) -> pd.DataFrame:
    """Where the pieces of each length go, by their number within that length.

    One row says: pieces ``first`` onwards of ``length`` fill sequences from
    ``sequence`` on, ``each`` of them side by side in every one from ``offset``.
    """
    used, sequence, out = Counter(), 0, []
    for taken, times in combinations:
        offset = 0
        for length, each in taken.items():
            out.append((length, used[length], each, sequence, offset))
            used[length] += each * times
            offset += each * length
        sequence += times
    return pd.DataFrame(out, columns=["length", "first", "each", "sequence", "offset"],
                        dtype="int64").sort_values(["length", "first"], ignore_index=True)


def pack(parts: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every row of ``parts`` a ``sequence_id`` and a gapless ``offset`` within it.

    ``parts`` needs ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``) and is
    read twice, so it should be a stored table. All its columns are kept. An empty
    table gives an empty result; repeated rows each get a place of their own.
    """
    grouped = parts.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(GROUPS)))
    counts = grouped.groupBy("length", "_group").count().toPandas()  # capacity * GROUPS at most
    counts = counts.sort_values(["length", "_group"], ignore_index=True)
    by_length = counts.groupby("length")["count"]
    before = (by_length.cumsum() - counts["count"]).to_numpy()
    group_keys = (counts["length"] * GROUPS + counts["_group"]).to_numpy(np.int64)
    table = places(plan({int(k): int(v) for k, v in by_length.sum().items()}, capacity))
    lookup = parts.sparkSession.sparkContext.broadcast((group_keys, before, table))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group_keys, before, table = lookup.value
        # Rows of a length lie together, so one search over both keys finds the row.
        starts = table["length"].to_numpy(float) * 2.0 ** 40 + table["first"].to_numpy()
        for batch in batches:
            length = batch["length"].to_numpy(np.int64)
            group = np.searchsorted(group_keys, length * GROUPS + batch.pop("_group").to_numpy())
            number = before[group] + batch.pop("_number").to_numpy() - 1
            row = table.iloc[np.searchsorted(starts, length * 2.0 ** 40 + number, "right") - 1]
            within, each = number - row["first"].to_numpy(), row["each"].to_numpy()
            yield batch.assign(sequence_id=row["sequence"].to_numpy() + within // each,
                               offset=row["offset"].to_numpy() + within % each * length)

    order = Window.partitionBy("length", "_group").orderBy("doc_id", "piece")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in parts.schema)
    return grouped.withColumn("_number", F.row_number().over(order)).mapInPandas(
        place, f"{schema}, sequence_id bigint, offset bigint")


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenize whole documents and pack them into sequences of at most ``capacity`` tokens.

    Only documents that are longer are cut. Other columns than ``doc_id`` and
    ``text`` are ignored; see ``pieces`` and ``pack`` for the columns returned.
    """
    return pack(staged(pieces(docs, tokenizer_file, capacity=capacity), "pieces"), capacity)
