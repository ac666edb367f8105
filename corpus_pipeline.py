"""Prepares the documents table for training, stage by stage.

Low-quality documents go first, then lines that repeat, then near copies of what is left.  The rest is mixed so that the
sources get their weights, and encoded to token ids.  Every stage reads the whole result of the one before from
storage, so a stage that fails can run again by itself.

Null and empty texts are documents without words: the quality score decides whether they stay, and only one of them is left
after near copies are dropped.  Rows without an id are kept like others.  Without any labels all documents count as good,
and an empty table gives an empty result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.corpus_bpe import decode_ids, encode_corpus
from millrace.llm.fuzzy_lines import drop_repeated_lines
from millrace.llm.quality_ranking import GOOD_SCORE, score_quality, train_quality
from millrace.llm.simhash import drop_near_copies
from millrace.llm.source_mix import mix_sources
from millrace.session import scratch_path
from millrace.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents that a model learnt from the folder's labels takes for good ones."""
    scored = score_quality(docs, train_quality(docs, read_table(spark, tables, "labels")), score_col="quality_score")
    return scored.where(F.col("quality_score") >= GOOD_SCORE).select(docs.columns)


def drop_repeated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, without lines that repeat or nearly repeat an earlier one; ``n_chars`` follows the text."""
    return (drop_repeated_lines(docs).withColumn("n_chars", F.char_length("text").cast("long"))
            .select(docs.columns))


def keep_one_copy(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_copies(docs, shingle=3, max_bits=3)


def mix(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Each document as often as the mix holds it."""
    return (mix_sources(docs).withColumn("copy", F.explode(F.array_repeat(F.lit(1), F.col("mix.copies").cast("int"))))
            .select(docs.columns))


def encode(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """``doc_id, n_tokens, ids, text`` of each document: its token ids, and the text that they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return decode_ids(encode_corpus(docs, ranks), ranks).select("doc_id", "n_tokens", "ids", F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("keep good documents", keep_good_documents),
    ("drop repeated lines", drop_repeated),
    ("keep one copy", keep_one_copy),
    ("mix sources", mix),
    ("encode", encode),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents of a tables folder and return the last one's result."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, "corpus-" + name.replace(" ", "-"))
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
