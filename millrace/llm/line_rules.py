"""Quality rules on documents, and on the lines that documents of a host share.

Menus, banners and notices repeat from page to page of a host.  Lines are normalised and hashed, the distinct texts
of a host that hold each line are counted, and lines above the limit are removed.  A document that keeps too few of
its words is rejected.  Exact copies of a text count once, so copying alone makes no line frequent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.text_sql import WORD, let, word_count
from millrace.session import checkpoint_root


def repeated_words(words: Column) -> Column:
    """The number of words that lie in a window of three words found at least twice in ``words``.

    Windows are sorted by hash, so equal ones are neighbours; the places of those are sorted again and the words
    they cover added up.
    """
    n_windows = F.greatest(F.size(words) - 2, F.lit(0))

    def covered(places: Column) -> Column:
        steps = F.transform(places, lambda p, k: F.least(F.lit(3), F.coalesce(F.get(places, k + 1) - p, F.lit(3))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def equal_places(windows: Column) -> Column:
        same = F.filter(windows, lambda w, k: F.coalesce(w["hash"] == F.get(windows, k - 1)["hash"], F.lit(False))
                        | F.coalesce(w["hash"] == F.get(windows, k + 1)["hash"], F.lit(False)))
        return F.sort_array(F.transform(same, lambda w: w["place"]))

    def from_hashes(hashes: Column) -> Column:
        windows = F.sort_array(F.transform(hashes, lambda h, k: F.struct(h.alias("hash"), k.alias("place"))))
        return (F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0))
                .otherwise(let(let(windows, equal_places), covered)))

    hashes = let(words, lambda w: F.transform(F.slice(w, 1, n_windows), lambda x, k: F.xxhash64(x, F.get(w, k + 1), F.get(w, k + 2))))
    return let(hashes, from_hashes).cast("long")


def text_measures(text: Column) -> dict[str, Column]:
    """The rules' measures of one text; all are 0 for a null text."""
    text = F.coalesce(text, F.lit(""))
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    with_words = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))
    return {
        "n_words": word_count(text),
        "word_chars": F.char_length(F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long"),
        "n_dup_lines": let(with_words, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
        "n_repeat_words": let(words, repeated_words),
    }


def normal_line(line: Column) -> Column:
    """Lower case, digits as 0, one space for each run of white space, and none at the ends."""
    return F.trim(F.regexp_replace(F.regexp_replace(F.lower(line), r"[0-9]+", "0"), r"\s+", " "))


def judge_documents(docs: DataFrame, host_col: str = "source", id_col: str = "doc_id", text_col: str = "text",
                    min_words: int = 50, most_repeated: int = 50, line_limit: int = 100, min_left: float = 0.3) -> DataFrame:
    """``id_col``, the measures of ``text_measures``, ``n_frequent_words``, ``kept_text``, ``base_failed`` and ``kept`` for each row.

    ``base_failed``: fewer than ``min_words`` words, or over ``most_repeated`` percent of them in repeated windows.
    A line is frequent when over ``line_limit`` distinct texts of the same host hold it; ``n_frequent_words`` are the
    words in such lines, and ``kept_text`` is the text without them.  A document is kept unless it failed the base rules or the rest has fewer than ``min_words``
    words or less than the share ``min_left`` of them.  A null text counts as empty, a null host as a
    host of its own.  Repeated rows and ids keep their own rows; other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.transform(F.filter(F.split(text, "\n", -1), lambda x: x.rlike(WORD)),
                        lambda x: F.struct(F.xxhash64(normal_line(x)).alias("line"), word_count(x).alias("words")))
    host, text_hash = F.struct(F.col(host_col).alias("host")).alias("host"), F.xxhash64(text).alias("text_hash")
    texts = docs.select(host, text_hash, lines.alias("lines")).dropDuplicates(["host", "text_hash"]).checkpoint()
    measured = docs.select(F.col(id_col).alias("id"), host, text_hash, F.col(text_col).alias("text"),
                           F.struct(*(v.alias(k) for k, v in text_measures(text).items())).alias("m"))
    frequent = (texts.select("host", F.explode(F.array_distinct("lines.line")).alias("line"))
                .groupBy("host", "line").count().where(F.col("count") > line_limit).drop("count"))
    removed = (texts.select("host", "text_hash", F.explode("lines").alias("x")).select("host", "text_hash", "x.line", "x.words")
               .join(frequent, ["host", "line"]).groupBy("host", "text_hash")
               .agg(F.sum("words").alias("n_frequent_words"), F.collect_set("line").alias("frequent")))
    others = F.filter(F.split("text", "\n", -1), lambda x: ~F.array_contains("frequent", F.xxhash64(normal_line(x))))
    left = F.col("n_words") - F.col("n_frequent_words")
    depleted = (F.col("n_frequent_words") > 0) & ((left < min_words) | (left < min_left * F.col("n_words")))
    return (measured.join(removed, ["host", "text_hash"], "left")
            .select(F.col("id").alias(id_col), "m.*", F.coalesce("n_frequent_words", F.lit(0)).alias("n_frequent_words"),
                    F.when(F.col("frequent").isNull(), F.col("text")).otherwise(F.array_join(others, "\n")).alias("kept_text"))
            .withColumn("base_failed", (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words")))
            .withColumn("kept", ~F.col("base_failed") & ~depleted))
