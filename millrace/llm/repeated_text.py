"""Removing passages that stand anywhere else in a corpus, byte for byte, by suffix arrays.

One suffix array over a corpus doesn't fit a machine, so the text is first divided among shards in a way that keeps equal
passages together.  Every window of ``length`` bytes belongs to the least hash of the short strings in it, its anchor.
Equal windows have the same anchor, neighbouring windows mostly share one, and a run of windows with one anchor
is a context.  Anchors that occur once are done: their windows are unique.

A context that occurs twice is repeated as a whole.  Where an anchor has different contexts, or one that may repeat itself, a shard sorts their suffixes by
induced sorting and compares each with its neighbour in that order; windows that agree with it are repeated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.suffix_order import suffix_array
from millrace.session import checkpoint_root, scratch_path

_GRAM = 32  # bytes hashed for an anchor


def _mixed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return ((left ^ (left >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            + (right ^ (right >> np.uint64(32))) * np.uint64(0x94D049BB133111EB))


def window_anchors(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every 32-byte string, and the anchor of every window of ``length`` bytes: the least hash in it."""
    hashes, size = np.ndarray((len(text) - 7,), "<u8", text, strides=(1,)) * np.uint64(0x9E3779B97F4A7C15), 8
    while size < _GRAM:
        hashes, size = _mixed(hashes[:-size], hashes[size:]), 2 * size
    hashes ^= hashes >> np.uint64(31)
    n_grams, size, least = length - _GRAM + 1, 1, hashes
    while 2 * size <= n_grams:
        least, size = np.minimum(least[:-size], least[size:]), 2 * size
    return hashes, np.minimum(least[:len(text) - length + 1], least[n_grams - size:])


def _meets_anchor_twice(hashes: np.ndarray, anchors: np.ndarray, starts: np.ndarray, n_grams: int) -> np.ndarray:
    """Whether the anchor of each run of windows stands in it twice; only then can the run repeat itself."""
    in_first = np.concatenate([(hashes[part[:, None] + np.arange(n_grams)] == anchors[part, None]).sum(axis=1)
                               for part in np.split(starts, range(10_000, len(starts), 10_000))])
    at_end = hashes[n_grams - 1:] == anchors  # the last string of a window is its anchor
    return in_first + np.add.reduceat(at_end, starts, dtype=np.int64) - at_end[starts] > 1


def _contexts(docs: DataFrame, length: int, look_twice: bool, piece: int = 1 << 21, most_windows: int = 4_096) -> DataFrame:
    """``doc, anchor, context, start, n_windows, twice`` for each run of windows with one anchor.  ``context`` is a hash of its
    bytes; ``twice`` tells whether the run may repeat itself, and is false throughout unless ``look_twice``.

    Texts are read ``piece`` bytes at a time, and runs are cut at ``most_windows``, which bounds what a task holds.
    """
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text in zip(batch["doc"].to_numpy(), batch["text"], strict=True):
                whole = text.as_buffer()
                if whole.size < length:
                    continue
                held = memoryview(whole)
                for begin in range(0, whole.size - length + 1, piece):
                    own = np.frombuffer(held[begin:begin + piece + length - 1], np.uint8)
                    hashes, anchors = window_anchors(own, length)
                    starts = np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1]])
                    sizes = np.diff(starts, append=len(anchors))
                    twice = _meets_anchor_twice(hashes, anchors, starts, length - _GRAM + 1) if look_twice else np.zeros(len(starts), bool)
                    if sizes.max() > most_windows:
                        parts = -(-sizes // most_windows)
                        nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
                        starts, twice = np.repeat(starts, parts) + nth * most_windows, np.repeat(twice, parts)
                        sizes = np.minimum(np.repeat(sizes, parts) - nth * most_windows, most_windows)
                    digests = [xxhash.xxh3_64_intdigest(own[a:a + n + length - 1]) for a, n in zip(starts.tolist(), sizes.tolist(), strict=True)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(starts), doc)), pa.array(anchors[starts].view(np.int64)), pa.array(np.array(digests, np.uint64).view(np.int64)),
                         pa.array(starts + begin), pa.array(sizes), pa.array(twice)],
                        ["doc", "anchor", "context", "start", "n_windows", "twice"])

    return docs.mapInArrow(found, "doc long, anchor long, context long, start long, n_windows long, twice boolean")


def repeated_windows(contexts: list[bytes], length: int) -> list[tuple[int, int, int]]:
    """``context, first, last`` for each run of windows that stand at two places of the ``contexts``."""
    sizes = np.array([len(c) for c in contexts])
    ends = np.cumsum(sizes + 1) - 1  # each context is followed by a separator
    text = np.frombuffer(b"\0".join(contexts) + b"\0" * 9, np.uint8)
    symbols = text[:ends[-1] + 2].astype(np.int32) + 2
    symbols[ends], symbols[-1] = 1, 0
    order = suffix_array(symbols, length)
    left = np.repeat(ends, sizes + 1) - np.arange(ends[-1] + 1)  # bytes from each place to its context's end
    before = np.full(len(symbols), -1, np.int64)  # the suffix before each in the order, by place in the text
    before[order[1:]] = order[:-1]
    places = np.flatnonzero(left >= length)
    places = places[before[places] >= 0]
    places = places[left[np.minimum(before[places], len(left) - 1)] >= length]
    words = np.ndarray((len(text) - 7,), "<u8", text, strides=(1,))
    for at in [*range(0, length - 7, 8), length - 8]:  # eight bytes of the common prefix at a time
        places = places[words[places + at] == words[before[places] + at]]
    repeated = np.zeros(len(left) + 1, np.int8)
    repeated[places] = repeated[before[places]] = 1
    edges = np.flatnonzero(np.diff(repeated, prepend=0))
    firsts, lasts = edges[::2], edges[1::2] - 1
    owners = np.searchsorted(ends, firsts)
    begins = ends - sizes
    return list(zip(owners.tolist(), (firsts - begins[owners]).tolist(), (lasts - begins[owners]).tolist(), strict=True))


def _compare(shards: DataFrame, length: int, most_bytes: int = 4_000_000) -> DataFrame:
    """``context, first, last``: the repeated windows among the contexts of each cell, from ``cell, context, text``."""
    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, cell = {}, 0, None

        def result() -> pa.RecordBatch:
            names = list(held)
            found = repeated_windows(list(held.values()), length)
            return pa.RecordBatch.from_arrays([pa.array([names[f[0]] for f in found], pa.int64()), *(pa.array([f[k] for f in found], pa.int64()) for k in (1, 2))],
                                              ["context", "first", "last"])

        for batch in batches:
            for own, context, text in zip(batch["cell"].to_pylist(), batch["context"].to_pylist(), batch["text"].to_pylist(), strict=True):
                if own != cell and size >= most_bytes:
                    yield result()
                    held, size = {}, 0
                cell = own
                if context not in held:  # crowded anchors bring a context several times
                    held[context] = text
                    size += len(text)
        if held:
            yield result()

    return (shards.repartition("cell").sortWithinPartitions("cell").select("cell", "context", "text")
            .mapInArrow(compared, "context long, first long, last long"))


def drop_repeated_text(docs: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, n_bytes, n_removed, n_spans, kept`` for each row of ``docs``.

    Every byte is removed that lies in a string of ``length`` bytes (64 or more) which also starts at another place of any
    text, its own included.  Strings are looked for in the texts as they are, not in what is left of them.  ``n_spans``
    counts the removed stretches and ``kept`` joins the other bytes.  A null text counts as empty.  Repeated rows are
    documents of their own, so each removes the other's text; other columns are ignored.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(F.col(id_col), text).alias("doc"), text.alias("text"))
    # The texts are read twice, which is cheaper than keeping all their runs.
    anchors = (_contexts(texts.select("doc", "text"), length, True).groupBy("anchor").agg(F.count("*").alias("n"), ((F.min("context") != F.max("context")) | F.bool_or("twice")).alias("differs"))
               .where("n > 1 or differs").drop("n"))
    _contexts(texts.select("doc", "text"), length, False).drop("twice").join(anchors, "anchor").write.parquet(path := scratch_path(spark, "repeated-text"))
    runs = spark.read.parquet(path)

    contexts = runs.groupBy("context").agg(F.count("*").alias("n"), F.first("anchor").alias("anchor"), F.first("differs").alias("differs"),
                                           F.min(F.struct("doc", "start", "n_windows")).alias("at"))
    whole = contexts.where("n > 1").select("context", F.lit(0).cast("long").alias("first"), (F.col("at.n_windows") - 1).alias("last"))
    # One text of each context that has to be compared, cut out of its document.
    unlike = (contexts.where("differs").groupBy("at.doc").agg(F.collect_list(F.struct("context", "anchor", "at.start", "at.n_windows")).alias("cuts")))
    cut = (texts.select("doc", "text").join(unlike, "doc").select("text", F.explode("cuts").alias("cut"))
           .select("cut.context", "cut.anchor", F.substring("text", F.col("cut.start").cast("int") + 1, F.col("cut.n_windows").cast("int") + length - 1).alias("text"))
           .dropDuplicates(["context"]))
    # The contexts of a crowded anchor are dealt to parts, and each two parts meet in a cell.
    crowds = (contexts.where("differs").groupBy("anchor").agg(F.ceil(F.sum(F.col("at.n_windows") + length) / 1_000_000).cast("int").alias("parts")).where("parts > 1"))
    own = F.pmod(F.xxhash64("context"), F.col("parts")).cast("int")
    met = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda k: (k != F.col("own")) | (F.col("parts") == 1))
    shards = (cut.join(crowds, "anchor", "left").withColumn("parts", F.coalesce("parts", F.lit(1))).withColumn("own", own).withColumn("other", F.explode(met))
              .withColumn("cell", F.xxhash64("anchor", F.least("own", "other"), F.greatest("own", "other"))))
    repeated = whole.unionByName(_compare(shards, length))
    spans = (runs.join(repeated, "context").select("doc", (F.col("start") + F.col("first")).alias("a"), (F.col("start") + F.col("last") + length).alias("b"))
             .groupBy("doc").agg(F.collect_set(F.struct("a", "b")).alias("spans")))

    @F.pandas_udf("n_removed long, n_spans long, kept binary")
    def cut_out(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, own in zip(texts, spans, strict=True):
            kept, end, n_spans = [], 0, 0
            for a, b in sorted((s["a"], s["b"]) for s in own) if own is not None else []:
                n_spans += a > end or not n_spans
                if a > end:
                    kept.append(text[end:a])
                end = max(end, b)
            left = b"".join([*kept, text[end:]])
            rows.append((len(text) - len(left), n_spans, left))
        return pd.DataFrame(rows, columns=["n_removed", "n_spans", "kept"])

    return (texts.join(spans, "doc", "left").select(F.col("id").alias(id_col), F.octet_length("text").cast("long").alias("n_bytes"), cut_out("text", "spans").alias("x"))
            .select(id_col, "n_bytes", "x.*"))
