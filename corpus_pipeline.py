"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, folder) and returns a DataFrame that is written
as Parquet and read again as the next stage's ``docs``. All stages but the last
return the columns of the table of documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from loanscope.llm import line_quality, mixing, packing, secrets, simhash
from loanscope.llm.queries import MIX_WEIGHTS
from loanscope.llm.staging import staged


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the rules, and their source's boilerplate lines from the others."""
    return line_quality.keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.keep_one(docs, shingle_words=3, max_bits=3)


def secret_scan(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask secrets in the texts."""
    return secrets.redact(docs)


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents at the rates that give each quality domain its share of the tokens."""
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
    return mixing.mix(docs, mixing.quality_domains(labels), MIX_WEIGHTS, anchor="good")


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the documents and place them in training sequences."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(docs, tokenizer)


STAGES = [
    ("quality rules", quality_rules),
    ("SimHash near-dedup", near_duplicates),
    ("secret scans", secret_scan),
    ("mixing sources to target weights", source_mix),
    ("best-fit packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, folder), name.lower().replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
