"""Named jobs of this subpackage: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanscope.llm import (
    katz,
    leaks,
    licences,
    line_quality,
    metric_search,
    mixing,
    packing,
    secrets,
    simhash,
    site_text,
    tokens,
    whitening,
)
from loanscope.session import tune

# Shares of the tokens that a training mix gives to documents by quality.
MIX_WEIGHTS = {"good": 0.9, "poor": 0.1, "toxic": 0.0}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return tune(spark).read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _word_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a 2048-token context."""
    return tokens.count_tokens(_table(spark, folder, "documents"), _word_tokenizer(), limit=2048)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces with their places in sequences of at most 2048 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), _word_tokenizer())


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: 3-word shingles, 3 bits."""
    groups = simhash.near_duplicates(_table(spark, folder, "documents"), 3, 3)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page and its length in characters."""
    return site_text.extract(_table(spark, folder, "pages")).withColumn(
        "n_chars", F.length("text").cast("bigint"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts per pattern, their digest, and all spans as text."""
    found = secrets.find_secrets(_table(spark, folder, "documents"))

    def count(kind: str) -> F.Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("bigint")

    def listed(spans: F.Column) -> F.Column:
        return F.array_join(F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("found", lambda s: s["kind"] != "format")
    return found.select("doc_id", count("assign").alias("n_assign"),
                        count("access").alias("n_access"), count("hex").alias("n_hex"),
                        F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("found")).alias("spans"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 best matches of every hundredth vector among all others, by inner product."""
    vectors = metric_search.whole_numbers(_table(spark, folder, "embeddings"))
    return metric_search.top_k(vectors, vectors.where("vec_id % 100 = 0"), 10)


def line_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it is kept."""
    verdicts = line_quality.judge(_table(spark, folder, "documents"))
    return verdicts.select(*(c for c in verdicts.columns if c not in ("row", "removed_share")), "removed_share")


def mixing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How often a training mix takes each document, by its likely quality."""
    return mixing.document_rates(_table(spark, folder, "documents"), mixing.quality_domains(
        _table(spark, folder, "labels")), MIX_WEIGHTS, anchor="good")


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every document that hold a licence notice, with the licence's family."""
    return licences.scan(_table(spark, folder, "documents"))


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document, learned from nine tenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    return katz.score(_table(spark, folder, "documents"), held_out)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that repeat ten words of a benchmark item, and the items' digest."""
    found = leaks.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    names = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"),
                        F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(names, 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the four directions of largest variance, scaled to unit variance."""
    vectors = metric_search.whole_numbers(_table(spark, folder, "embeddings"), scale=256)
    model, distinct = whitening.fit(vectors, 4)
    error = whitening.identity_error(distinct, model)
    sums = F.lit(model.sums.tolist()).cast("array<bigint>")
    away = F.zip_with("vector", sums, lambda x, s: F.coalesce(x, F.lit(0)) * model.n - s)
    explained = F.lit((model.variances / (model.total_variance or 1)).tolist()).cast("array<double>")
    return whitening.transform(vectors, model).select(
        "vec_id", F.lit(model.n).cast("bigint").alias("n"),
        F.aggregate(away, F.lit(0).cast("bigint"), lambda n, d: n + d * d).alias("deviation"),
        F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "whitened",
        explained[F.col("at")].alias("explained"), F.lit(error).alias("identity_error"))
