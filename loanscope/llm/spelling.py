"""Spelling variants: rare words that are one edit away from a much more frequent word.

Words within one edit are found by asymmetric chunks. The longer word of a pair
(or either, if they are equally long) contributes disjoint chunks, its two halves;
an edit changes one of them and leaves the other as it is. The other word
contributes its grams of the same lengths from all places that the edit allows: at
most one place off, as a half after the edit moves with the end of the word. As very
many words share a half, the half with the edit is split in two once more, which
again leaves one part as it is. What matches is then compared letter by letter.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanscope.llm.staging import staged

# Letters in Latin-1, where each has one byte; A to Z count as a to z.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0xC0 else 32 for c in range(256))
# Different words that a task counts before it hands them on.
HELD_WORDS = 500_000
PARTS = 4  # two halves of two chunks each


def words_of(text: str | None) -> list[bytes]:
    """Runs of the letters A to Z and U+00C0 to U+00FF, in Latin-1."""
    return (text or "").encode("latin-1", "replace").translate(_LETTERS).split()


def count_words(docs: DataFrame, least_length: int = 6, least_count: int = 5) -> DataFrame:
    """``word`` and ``n`` of all words of the documents with enough letters and occurrences."""
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = Counter()

        def counted() -> pd.DataFrame:
            return pd.DataFrame({"word": pd.Series([w.decode("latin-1") for w in held], dtype=object),
                                 "n": pd.Series(list(held.values()), dtype="int64")})

        for batch in batches:
            for text in batch["text"]:
                held.update(w for w in words_of(text) if len(w) >= least_length)
                if len(held) >= HELD_WORDS:
                    yield counted()
                    held.clear()
        yield counted()

    return docs.select("text").mapInPandas(rows, "word string, n bigint").groupBy("word").agg(
        F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _keys(length: Column, own: Column) -> Column:
    """What a word of ``own`` letters shares with one of ``length`` letters, by the part that an edit changes.

    A part's borders count from the start of the word before the edit and from its end after it.
    """
    word = F.col("word")

    def key(part: int) -> Column:
        start, end = (F.floor(length * i / PARTS).cast("int") for i in (part, part + 1))
        kept = length - end  # letters after the changed part
        return F.struct(length.alias("length"), F.lit(part).alias("part"),
                        word.substr(F.lit(1), start).alias("head"),
                        word.substr(own - kept + 1, kept).alias("tail"))

    return F.array(*(key(part) for part in range(PARTS)))


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of ``words`` (``word``, ``n``, no word twice) that one inserted, deleted or replaced letter parts.

    Returns ``word``, ``near`` and ``near_n``, every pair in both directions.
    """
    own = F.char_length("word")
    chunks = words.select(F.col("word").alias("long"), F.col("n").alias("long_n"),
                          F.explode(_keys(own, own)).alias("key"))
    grams = words.select("word", "n", F.explode(F.concat(_keys(own, own), _keys(own + 1, own))).alias("key"))
    same = F.char_length("long") == own
    pairs = chunks.join(grams, "key").where(
        (~same | (F.col("long") < F.col("word"))) & (F.levenshtein("long", "word", 1) == 1))
    once = pairs.select("long", "long_n", "word", "n").distinct()  # letters in a row match in several parts
    return once.select("word", F.col("long").alias("near"), F.col("long_n").alias("near_n")).unionByName(
        once.select(F.col("long").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))


def _roots(forms: DataFrame) -> DataFrame:
    """The end of each word's chain of forms. Each round doubles the steps taken at once.

    A form is more frequent than its word, so chains have no circles and few links.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("_at"), F.col("root").alias("_next"))
        joined = roots.join(further, roots["root"] == further["_at"], "left")
        roots = staged(joined.select("word", F.coalesce("_next", "root").alias("root"),
                                     F.col("_next").isNotNull().alias("moved")), "roots")
        if roots.where("moved").isEmpty():
            return roots.select("word", "root")


def group_variants(docs: DataFrame, least_length: int = 6, least_count: int = 5,
                   times: int = 5) -> DataFrame:
    """Group the words of all documents with the words that they seem to be misspellings of.

    ``docs`` needs ``text``; other columns are ignored, null and empty texts have no
    words, and repeated rows count as often as they occur. Words are runs of the letters
    A to Z, taken as a to z, and U+00C0 to U+00FF, with at least ``least_length`` letters
    and ``least_count`` occurrences. Returns per ``word`` its count ``n``; ``n_near``, how
    many words one edit parts from it; ``form``, the most frequent of these (of equals the
    first in code-point order) if it is at least ``times`` (2 or more) as frequent, with
    its count ``form_n``; and ``root``, where the chain of forms ends, the word itself if
    it has no form. An empty table gives an empty result.
    """
    words = staged(count_words(docs, least_length, least_count), "words")
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    best_n = -F.col("best")["col1"]
    named = best_n >= times * F.col("n")
    grouped = staged(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(named, F.col("best")["near"]).alias("form"), F.when(named, best_n).alias("form_n")), "forms")
    roots = _roots(grouped.where(F.col("form").isNotNull()))
    return grouped.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
