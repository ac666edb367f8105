"""The corpus operators applied to the whole tables of a folder.

Every query takes a session and the folder that holds the tables.  Tokenizer files come from the folder that
the environment variable ``TOKENIZER_DIR`` names, unless a caller passes another.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.corpus_bpe import decode_ids, encode_corpus
from millrace.llm.fuzzy_lines import drop_repeated_lines
from millrace.llm.language_id import identify_languages, train_languages
from millrace.llm.line_rules import judge_documents
from millrace.llm.quality_ranking import GOOD_SCORE, held_out, score_quality, train_quality
from millrace.llm.repeated_text import drop_repeated_text
from millrace.llm.simhash import group_near_copies
from millrace.llm.source_mix import mix_sources
from millrace.llm.token_counts import count_tokens
from millrace.llm.token_files import read_checksums, write_token_files
from millrace.llm.vector_search import nearest_vectors
from millrace.session import scratch_path
from millrace.sources.tables import read_table


def _tokenizer(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def token_files(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Writes all documents as token ids to Arrow files and reads them back: where each document starts in
    the stream, its number of ids with the end id, and their checksum."""
    index = write_token_files(read_table(spark, tables, "documents"), scratch_path(spark, "token-files"),
                              _tokenizer("byte_bpe_50k.json", tokenizers))
    return read_checksums(index).select("doc_id", "start", "n_tokens", "ids_crc32")


def token_counts(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """The number of tokens of every document, and whether it exceeds a context of 512."""
    return count_tokens(read_table(spark, tables, "documents"), _tokenizer("byte_bpe_50k.json", tokenizers))


def corpus_bpe(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Encodes and decodes all documents: the number of ids, and digests of the ids and of the decoded bytes."""
    ranks = _tokenizer("byte_bpe_50k.tiktoken", tokenizers)
    return (decode_ids(encode_corpus(read_table(spark, tables, "documents"), ranks), ranks)
            .select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")))


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Scores every document by a model learnt from the labels that aren't held out."""
    docs = read_table(spark, tables, "documents")
    model = train_quality(docs, read_table(spark, tables, "labels"))
    return (score_quality(docs.select("doc_id", "text"), model, score_col="score")
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted")))


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Mixes all documents so that their sources share the words 5 to 2 to 1, and says how much is taken of each."""
    mixed = mix_sources(read_table(spark, tables, "documents"))
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.size") * F.col("mix.copies")).alias("taken"))


def quality_rules(spark: SparkSession, tables: str) -> DataFrame:
    """The measures and verdict of the document and line rules on every document, with sources as hosts."""
    return judge_documents(read_table(spark, tables, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_frequent_words")


def near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """The SimHash fingerprint of every document and its group of near copies."""
    return group_near_copies(read_table(spark, tables, "documents"), shingle=3, max_bits=3).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def line_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the lines that repeat or nearly repeat an earlier line of the corpus."""
    deduped = drop_repeated_lines(read_table(spark, tables, "documents"))
    return deduped.select("doc_id", F.coalesce(F.size("removed_lines"), F.lit(0)).alias("n_removed_lines"), "removed_lines", "text")


def vector_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The 5 nearest vectors by cosine to every fiftieth one."""
    return nearest_vectors(read_table(spark, tables, "embeddings"), F.col("vec_id") % 50 == 0)


def repeated_text(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without the passages of 200 bytes that also stand elsewhere."""
    return drop_repeated_text(read_table(spark, tables, "documents"), length=200).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, by a filter learnt from the documents that aren't held out."""
    docs = read_table(spark, tables, "documents")
    model = train_languages(docs.where(~held_out(F.col("doc_id"))))
    return identify_languages(docs.select("doc_id", "text"), model, score_col="score").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
