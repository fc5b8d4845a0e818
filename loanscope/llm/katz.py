"""Score texts with a Katz back-off model of word pairs learned from the corpus.

Counts up to ``MAX_DISCOUNTED`` are discounted by Good-Turing estimates. What a
context loses goes to the words never seen after it, in proportion to their own
probability, with a weight that makes every context's probabilities add up to one.

A corpus has nearly as many different word pairs as words, so pairs don't travel as
rows. Texts are gathered in chunks. Each chunk asks for the corpus's counts of its
different words and pairs, in packed blocks of hashes spread over all tasks, and gets
the counts back in the same order. However frequent a pair is, a chunk asks for it once.
"""

from __future__ import annotations

from array import array
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanscope.llm.staging import staged

MAX_DISCOUNTED = 5
# Set aside in every context for what was never seen there, in occurrences.
RESERVED = 0.5
START, END = 0, 1  # numbers of the marks around each text
# A task holds one chunk or one block at a time, some 100 bytes for each of its tokens.
CHUNK_TOKENS = 1 << 20
# Tokens whose words or pairs one task adds up.
BLOCK_TOKENS = 1 << 21


def _chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Texts as numbers of words, with the hashes of these words, some million tokens a row."""
    numbers = count(TaskContext.get().partitionId() << 12)

    def empty():
        words = defaultdict(count().__next__)
        words[b" "], words[b"\n"]  # START and END: no word holds white space
        return [], [], array("i"), words

    def packed(ids, held_out, tokens, words) -> pd.DataFrame:
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
        return pd.DataFrame({"chunk": [next(numbers)], "doc_ids": [ids], "held_out": [held_out],
                             "n_tokens": [len(tokens)], "tokens": [tokens.tobytes()],
                             "words": [hashes.tobytes()]})

    ids, held_out, tokens, words = empty()
    for batch in batches:
        for doc_id, text, held in batch.itertuples(index=False):
            ids.append(doc_id)
            held_out.append(held)
            tokens.append(START)
            tokens.extend(map(words.__getitem__, text.encode().lower().split()))
            tokens.append(END)
            if len(tokens) >= CHUNK_TOKENS:
                yield packed(ids, held_out, tokens, words)
                ids, held_out, tokens, words = empty()
    if ids:
        yield packed(ids, held_out, tokens, words)


class Chunk:
    """A chunk's different words and pairs, and where its texts use them."""

    def __init__(self, row):
        tokens = np.frombuffer(row.tokens, np.int32)
        self.words = np.frombuffer(row.words, np.uint64)
        at = np.flatnonzero(tokens != END)  # each with the token after it
        self.doc = (np.cumsum(tokens == START, dtype=np.int32) - 1)[at]
        self.word = tokens[at + 1]
        pairs, pair = np.unique(tokens[at].astype(np.int64) << 32 | self.word, return_inverse=True)
        self.pair = pair.astype(np.int32)
        self.before, self.after = (pairs >> 32).astype(np.int32), pairs.astype(np.int32)
        self.learned = ~np.asarray(row.held_out, bool)[self.doc]

    def questions(self) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
        """Hashes of all words and of all pairs, with their counts in texts to learn from."""
        pairs = self.words[self.before] * np.uint64(0x9E3779B97F4A7C15) + self.words[self.after]
        for kind, hashes, used in (("word", self.words, self.word), ("pair", pairs, self.pair)):
            yield kind, hashes, np.bincount(used[self.learned], minlength=len(hashes))


def _blocks(hashes: np.ndarray, blocks: int) -> list[np.ndarray]:
    """Which of the ``hashes`` go to each block."""
    block = (hashes % np.uint64(blocks)).astype(np.int64)
    return np.split(np.argsort(block, kind="stable"), np.cumsum(np.bincount(block, minlength=blocks))[:-1])


def _add_up(group: pd.DataFrame) -> pd.DataFrame:
    """Corpus counts for every chunk's part of a block; one chunk is told to own each entry.

    An answer is twice the count, plus one for the owner. The first row also says how many
    entries have each small count, how many have any, and their sum.
    """
    parts = [np.frombuffer(h, np.uint64) for h in group["hashes"]]
    counts = np.concatenate([np.frombuffer(n, np.int64) for n in group["counts"]])
    _, first, which = np.unique(np.concatenate(parts), return_index=True, return_inverse=True)
    totals = np.zeros(len(first), np.int64)
    np.add.at(totals, which, counts)
    answers = 2 * totals[which]
    answers[first] += 1
    small = np.bincount(totals[totals <= MAX_DISCOUNTED + 1], minlength=MAX_DISCOUNTED + 2)
    summary = [*small[1:].tolist(), int((totals > 0).sum()), int(totals.sum())]
    split = np.split(answers, np.cumsum([len(p) for p in parts])[:-1])
    return group[["chunk", "kind", "block"]].assign(
        answers=[a.tobytes() for a in split], summary=[summary] + [None] * (len(group) - 1))


def discounts(found: list[int]) -> np.ndarray:
    """Good-Turing factors for counts 0 to ``MAX_DISCOUNTED``; ``found[r - 1]`` entries have count r.

    Where the corpus is too small for an estimate between 0 and 1, a count loses half
    an occurrence.
    """
    k, once = MAX_DISCOUNTED, max(1, found[0])
    many, out = (k + 1) * found[k] / once, [0.0]
    for r in range(1, k + 1):
        estimate = (r + 1) * found[r] / (r * max(1, found[r - 1]))
        factor = (estimate - many) / (1 - many) if many != 1 else 0.0
        out.append(factor if 0 < factor < 1 else 1 - 0.5 / r)
    return np.array(out)


def _kept(counts: np.ndarray, factors: np.ndarray) -> np.ndarray:
    return counts * np.where(counts < len(factors), factors[np.minimum(counts, len(factors) - 1)], 1.0)


def score(docs: DataFrame, held_out: Column) -> DataFrame:
    """Log10 probability of every row's whole text, learned from rows not ``held_out``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A text is its words,
    separated by ASCII white space with A to Z lower-cased, and one end. Words never
    seen in training count as one unknown word. Returns ``doc_id``, ``held_out``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (each
    word by its own count plus 0.1) and ``score``, one row per input row, repeated rows
    included. A null text is empty and holds the end alone. If no row is left to learn from,
    every token is unknown. An empty table gives an empty result.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    chunks = staged(docs.select("doc_id", F.coalesce("text", F.lit("")), F.coalesce(
        held_out, F.lit(False))).mapInPandas(
        _chunks, f"chunk bigint, doc_ids array<{id_type}>, held_out array<boolean>, n_tokens bigint, "
                 "tokens binary, words binary"), "chunks", "zstd")
    blocks = 1 + (chunks.agg(F.sum("n_tokens")).first()[0] or 0) // BLOCK_TOKENS

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                for kind, hashes, counts in Chunk(row).questions():
                    yield pd.DataFrame([(row.chunk, kind, i, hashes[part].tobytes(), counts[part].tobytes())
                                        for i, part in enumerate(_blocks(hashes, blocks)) if len(part)],
                                       columns=["chunk", "kind", "block", "hashes", "counts"])

    asked = chunks.mapInPandas(ask, "chunk bigint, kind string, block bigint, hashes binary, counts binary")
    answers = staged(asked.groupBy("kind", "block").applyInPandas(
        _add_up, "chunk bigint, kind string, block bigint, answers binary, summary array<bigint>"), "counts", "zstd")
    size = MAX_DISCOUNTED + 3
    sums = {r[0]: list(r[1:]) for r in answers.where("summary is not null").groupBy("kind").agg(
        *(F.sum(F.col("summary")[i]) for i in range(size))).collect()}
    word_sums, pair_sums = (sums.get(kind, [0] * size) for kind in ("word", "pair"))
    word_factors, pair_factors = discounts(word_sums), discounts(pair_sums)
    kinds, total = word_sums[-2:]
    small = np.arange(1, MAX_DISCOUNTED + 1)
    freed = float(((1 - word_factors[1:]) * small) @ word_sums[:MAX_DISCOUNTED]) + RESERVED

    def rate(chunk_rows: pd.DataFrame, answer_rows: pd.DataFrame) -> pd.DataFrame:
        row = next(chunk_rows.itertuples())
        chunk, counts, owned = Chunk(row), {}, {}
        for kind, hashes, _ in chunk.questions():
            own = answer_rows[answer_rows["kind"] == kind].sort_values("block")
            given = np.empty(len(hashes), np.int64)
            given[np.concatenate(_blocks(hashes, blocks))] = np.frombuffer(b"".join(own["answers"]), np.int64)
            counts[kind], owned[kind] = given >> 1, given & 1 == 1
        words, pairs = counts["word"], counts["pair"]
        p = np.where(words > 0, _kept(words, word_factors), freed) / (total + RESERVED)
        followed = words.copy()
        followed[START] = words[END]  # every text starts and ends once
        share = _kept(pairs, pair_factors) / (followed[chunk.before] + RESERVED)
        log_p = np.log10(np.where(pairs > 0, share, p[chunk.after]))
        base = np.log10((words + 0.1) / (total + 0.1 * (kinds + 1)))
        n = len(row.doc_ids)

        def per_text(values: np.ndarray | None = None) -> np.ndarray:
            return np.bincount(chunk.doc, values, minlength=n)

        # What contexts keep for the words seen after them, each pair told once in the corpus.
        told = owned["pair"] & (pairs > 0)
        kept, covered = (np.bincount(chunk.before[told], v[told], minlength=len(words))
                         for v in (share, p[chunk.after]))
        contexts = np.flatnonzero(kept)
        unseen = pairs[chunk.pair] == 0
        missed, times = np.unique(
            chunk.doc[unseen].astype(np.int64) << 32 | chunk.before[chunk.pair[unseen]], return_counts=True)
        hashes = chunk.words.view(np.int64)
        return pd.DataFrame({
            "row": [(row.chunk << 22) + np.arange(n)], "doc_id": [row.doc_ids], "held_out": [row.held_out],
            "n_tokens": [per_text()], "n_known": [per_text(words[chunk.word] > 0).astype(np.int64)],
            "base_score": [per_text(base[chunk.word])], "log_p": [per_text(log_p[chunk.pair])],
            "context": [hashes[contexts]], "kept": [kept[contexts]], "covered": [covered[contexts]],
            "missed_row": [(row.chunk << 22) + (missed >> 32)],
            "missed_context": [hashes[missed & 0xFFFFFFFF]], "times": [times]})

    rated = staged(chunks.groupBy("chunk").cogroup(answers.drop("summary").groupBy("chunk")).applyInPandas(
        rate, f"row array<bigint>, doc_id array<{id_type}>, held_out array<boolean>, n_tokens array<bigint>, "
              "n_known array<bigint>, base_score array<double>, log_p array<double>, context array<bigint>, "
              "kept array<double>, covered array<double>, missed_row array<bigint>, "
              "missed_context array<bigint>, times array<bigint>"), "rated", "zstd")

    def rows(*columns: str) -> DataFrame:
        return rated.select(F.inline(F.arrays_zip(*columns)))

    weights = rows("context", "kept", "covered").groupBy("context").agg(
        F.log10((1 - F.sum("kept")) / (1 - F.sum("covered"))).alias("weight"))
    backed_off = rows("missed_row", "missed_context", "times").join(
        weights, F.col("missed_context") == F.col("context")).groupBy(
        F.col("missed_row").alias("row")).agg(F.sum(F.col("times") * F.col("weight")).alias("weights"))
    return rows("row", "doc_id", "held_out", "n_tokens", "n_known", "base_score", "log_p").join(
        backed_off, "row", "left").select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(total).cast("bigint").alias("train_tokens"),
        "base_score", (F.col("log_p") + F.coalesce("weights", F.lit(0.0))).alias("score"))
