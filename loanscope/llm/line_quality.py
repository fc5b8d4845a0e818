"""Quality rules on documents and on lines that recur across a source's documents.

Everything is built-in column functions. Lines are normalised and hashed; per
source, the documents that hold a line are counted. Lines above the limit are
boilerplate. A document that loses most of its words with them is depleted and
rejected, as is one that fails the rules on its own text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanscope.llm.staging import staged

SPACE = " \t\n\u000b\f\r"
WORD_GAP = "[ \\t-\\r]+"
WORD = "[^ \\t-\\r]+"
SYMBOLS = "[#*$%&|<>]"
WINDOW = 5

# A line is boilerplate in more documents of its source than this share, and this number.
MAX_SHARE = 0.02
MAX_DOCUMENTS = 20
# A document is depleted if boilerplate lines hold more than this share of its words, or
# if they leave fewer words than any document needs.
MAX_REMOVED = 0.7
MIN_WORDS = 10


def words(text: Column) -> Column:
    """The words of a text, separated by ASCII white space."""
    trimmed = F.btrim(text, F.lit(SPACE))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, WORD_GAP)).otherwise(
        F.array().cast("array<string>"))


def repeated_window_words(hashes: Column, n_words: Column) -> Column:
    """Words that lie in a window of ``WINDOW`` words found twice or more in the text.

    ``hashes`` are those of the windows in order. Sorted by hash, equal windows are
    neighbours; their positions, in order again, cover up to ``WINDOW`` words each.
    """
    placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def positions(pairs: Column) -> Column:
        twice = F.filter(F.transform(pairs, lambda p, j: F.when(
            (p["h"] == F.get(pairs, j - 1)["h"]) | (p["h"] == F.get(pairs, j + 1)["h"]), p["i"])),
            lambda i: i.isNotNull())
        return F.sort_array(twice)

    def covered(at: Column) -> Column:
        return F.aggregate(F.transform(at, lambda i, j: F.least(
            F.lit(WINDOW), F.coalesce(F.get(at, j + 1), n_words) - i)), F.lit(0), lambda a, x: a + x)

    # A one-element array names an intermediate result, so that it is computed once.
    def once(value: Column, use) -> Column:
        return F.element_at(F.transform(F.array(value), use), 1)

    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
        once(placed, lambda p: once(positions(p), covered)))


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts of every row's own text, and whether it fails the rules on them."""
    text = F.coalesce("text", F.lit(""))
    windows = F.when(F.size("words") >= WINDOW, F.transform(
        F.sequence(F.lit(0), F.size("words") - WINDOW),
        lambda i: F.xxhash64(*(F.get("words", i + k) for k in range(WINDOW))))).otherwise(
        F.array().cast("array<bigint>"))
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.btrim(x, F.lit(SPACE))) > 0)
    base = (docs.select("doc_id", F.xxhash64("doc_id", "source", "text").alias("row"),
                        text.alias("text"), words(text).alias("words"), lines.alias("lines"))
            .withColumn("windows", windows))
    counts = base.select(
        "doc_id", "row", F.size("words").alias("n_words"),
        F.length(F.array_join("words", "")).alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        repeated_window_words(F.col("windows"), F.size("words")).alias("n_repeat_words"))
    counts = counts.select("doc_id", "row", *(F.col(c).cast("bigint").alias(c)
                                              for c in counts.columns[2:]))
    return counts.withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > 20 * F.col("n_words")))


def line_table(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` and line with words: the normalised line's hash, and its words.

    ``at`` is the line's place in the text. ``body`` is a hash of the row's whole text,
    which only exact copies share.
    """
    lines = F.transform(F.split("text", "\n"), lambda x: F.lower(F.btrim(x, F.lit(SPACE))))
    lines = F.filter(F.transform(lines, lambda x, i: F.struct(
        F.xxhash64(x).alias("line"), F.regexp_count(x, F.lit(WORD)).alias("words"), i.alias("at"))),
        lambda x: x["words"] > 0)
    return (docs.where("text is not null")
            .select(F.xxhash64("doc_id", "source", "text").alias("row"),
                    F.coalesce("source", F.lit("")).alias("source"),
                    F.xxhash64("text").alias("body"), F.explode(lines).alias("own"))
            .select("row", "source", "body", "own.*"))


def frequent_lines(lines: DataFrame) -> DataFrame:
    """``source`` and ``line`` of lines in too many documents of their source.

    Exact copies of one text count as one document; a popular text is no boilerplate.
    """
    bodies = lines.groupBy("source", "line", "body").agg(F.lit(1).alias("one"))
    total = lines.groupBy("source", "body").agg(F.lit(1).alias("one")).groupBy("source").agg(
        F.sum("one").alias("documents"))
    held = bodies.groupBy("source", "line").agg(F.sum("one").alias("held")).where(
        F.col("held") > MAX_DOCUMENTS)
    return held.join(total, "source").where(
        F.col("held") > MAX_SHARE * F.col("documents")).select("source", "line")


def _judged(docs: DataFrame) -> DataFrame:
    """``judge`` and ``boilerplate``, the hashes of the row's boilerplate lines, null if none."""
    lines = line_table(docs)
    found = (lines.join(frequent_lines(lines), ["source", "line"])
             .groupBy("row", "at").agg(F.max("words").alias("words"), F.max("line").alias("line"))  # once for equal rows
             .groupBy("row").agg(F.sum("words").alias("removed"),
                                 F.collect_set("line").alias("boilerplate")))
    removed = F.coalesce("removed", F.lit(0))
    return (text_statistics(docs).join(found, "row", "left")
            .withColumn("removed_share", F.coalesce(F.try_divide(removed, F.col("n_words")), F.lit(0.0)))
            .withColumn("kept", ~F.col("base_failed") & (F.col("removed_share") <= MAX_REMOVED)
                        & (F.col("n_words") - removed >= MIN_WORDS))
            .drop("removed"))


def judge(docs: DataFrame) -> DataFrame:
    """Verdict on every row of ``docs`` (``doc_id``, ``text``, ``source``).

    Returns ``doc_id``, ``row`` (a hash of the three columns), the counts of
    ``text_statistics``, ``removed_share`` (share of the words that lie in boilerplate
    lines, each line as often as it occurs) and ``kept``. One row per input row; equal rows
    get equal verdicts. A null text has no words and fails; rows without a source form
    one source. Other columns are ignored, and an empty table gives an empty result.
    """
    return _judged(docs).drop("boilerplate")


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns, without boilerplate lines.

    ``n_chars`` is set anew where lines are removed; all other rows stay as they are.
    """
    # Stored before it is filtered: a filter would be pushed below the text functions
    # and compute them again for every word.
    verdicts = staged(_judged(docs).select(
        F.col("row").alias("_row"), "kept", F.col("boilerplate").alias("_cut")), "verdicts")
    good = verdicts.where("kept").groupBy("_row").agg(F.first("_cut").alias("_cut"))
    own = F.array_join(F.filter(F.split("text", "\n"), lambda x: ~F.array_contains(
        "_cut", F.xxhash64(F.lower(F.btrim(x, F.lit(SPACE)))))), "\n")
    changed = {"text": F.when(F.col("_cut").isNotNull(), own).otherwise(F.col("text"))}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.col("_cut").isNotNull(), F.length(own).cast(
            docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars"))
    return docs.withColumn("_row", F.xxhash64("doc_id", "source", "text")).join(
        good, "_row").withColumns(changed).select(*docs.columns)
