"""Token statistics over lines of text.

Every operator tokenises in generated code, explodes tokens and aggregates with a map-side
partial aggregate before the shuffle, so a token that makes up a large share of all tokens is
combined inside each task and never piles up in one reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.text import tokens


def explode_tokens(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """One ``word`` row per token of ``line_col``; ``keep`` columns ride along."""
    return lines.select(*keep, F.explode(tokens(line_col)).alias("word"))


def word_count(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``word, n``: how often each token occurs; blank lines contribute nothing."""
    return explode_tokens(lines, line_col).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_count_by_key(lines: DataFrame, key: str, line_col: str = "line") -> DataFrame:
    """``key, word, n``: token counts per value of ``key`` (for example per log file)."""
    return (explode_tokens(lines, line_col, (key,))
            .groupBy(key, "word").agg(F.count(F.lit(1)).alias("n")))


def ranked_top(df: DataFrame, k: int, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order``, numbered 1..k in ``rank_col``.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k followed by a merge of at most
    ``k`` rows per partition, so only ``k`` rows ever meet in one task.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_words(lines: DataFrame, k: int = 100, line_col: str = "line") -> DataFrame:
    """``rank, word, n`` for the ``k`` most frequent tokens; ties by word, ascending."""
    counts = word_count(lines, line_col)
    return ranked_top(counts, k, [F.col("n").desc(), F.col("word").asc()]).select("rank", "word", "n")


def word_file_index(lines: DataFrame, file_col: str, line_col: str = "line") -> DataFrame:
    """``word, files, n_files``: for each token, the sorted distinct files containing it.

    ``collect_set`` is partially aggregated in each task, so a file's repeated tokens collapse
    before the single shuffle; a token's set never exceeds the number of files.
    """
    return (explode_tokens(lines, line_col, (file_col,)).groupBy("word")
            .agg(F.array_sort(F.collect_set(file_col)).alias("files"))
            .withColumn("n_files", F.size("files").cast("bigint")))


def approx_distinct_words(lines: DataFrame, line_col: str = "line", buckets: int = 64,
                          bucket_rsd: float = 0.035) -> DataFrame:
    """``n_words``: a HyperLogLog++ estimate of the number of distinct tokens.

    Tokens are split into ``buckets`` by a hash independent of the sketch's own hash; each
    bucket holds a disjoint share of the distinct tokens and gets a small sketch, and the
    estimates are summed.  The relative error of the sum is about ``bucket_rsd / sqrt(buckets)``
    (0.45% at the defaults), every sketch has a fixed size, and the final merges are spread over
    ``buckets`` groups instead of one.
    """
    words = explode_tokens(lines, line_col)
    per_bucket = (words.groupBy(F.pmod(F.hash("word"), F.lit(buckets)).alias("b"))
                  .agg(F.approx_count_distinct("word", bucket_rsd).alias("n")))
    return per_bucket.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_words"))


def frequent_words(lines: DataFrame, one_in: int = 100, line_col: str = "line",
                   buckets: int = 1 << 16) -> DataFrame:
    """``word, n_est``: tokens making up at least one in ``one_in`` of all tokens, with exact
    counts.

    Two passes, each with a small shuffle.  First every token is counted into one of
    ``buckets`` hash buckets; a frequent token's bucket holds at least ``1/one_in`` of all
    tokens, and at most ``one_in`` buckets can.  Then only tokens in those buckets (a broadcast
    list of at most ``one_in`` ids) are counted word by word.  No token outside the heavy
    buckets is ever shuffled, so the many one-off tokens (ids, amounts) cost nothing.
    """
    words = explode_tokens(lines, line_col).withColumn(
        "_b", F.pmod(F.xxhash64("word"), F.lit(buckets)))
    # At most ``buckets`` rows, so the grand total is taken with an unpartitioned window.
    per_bucket = (words.groupBy("_b").agg(F.count(F.lit(1)).alias("_c"))
                  .withColumn("_total", F.sum("_c").over(Window.partitionBy())))
    heavy = per_bucket.where(F.col("_c") * F.lit(one_in) >= F.col("_total")).select("_b", "_total")
    counts = (words.join(F.broadcast(heavy), "_b")
              .groupBy("word").agg(F.count(F.lit(1)).alias("n_est"), F.max("_total").alias("_total")))
    return counts.where(F.col("n_est") * F.lit(one_in) >= F.col("_total")).select("word", "n_est")
