"""Near-duplicate documents by SimHash, with pairs discarded by their distances to pivots.

A fingerprint has 64 bits; documents link when theirs differ in at most ``max_bits``.  Two such fingerprints agree in
at least two of ``max_bits + 2`` blocks of bits, so those that share two blocks are brought together.  There
the distances of each to many reference fingerprints, the pivots, are worked out once.  By the triangle inequality a
pair that differs by more than ``max_bits`` in any of them can't link and is discarded; the survivors are verified.

Equal fingerprints are one from the start.  A crowded pair of blocks is split into chunks, and each two chunks are
compared in a task of their own that reports only who belongs together, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.components import component_roots
from millrace.session import checkpoint_root

_PIVOTS = np.random.default_rng(64).integers(0, 1 << 64, 16, np.uint64)


def text_fingerprint(text: str | None, shingle: int = 3) -> int:
    """The SimHash of a text's word shingles, as an unsigned number.

    A-Z are lower-cased, words are runs of characters other than ASCII white space, and every shingle counts as
    often as it occurs.  A text of fewer words is one shingle; one without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line, ends = b" ".join(words), [0, *accumulate(len(w) + 1 for w in words)]
    spans = zip(ends, ends[shingle:] if len(words) > shingle else ends[-1:])
    hashes = np.array([xxhash.xxh64_intdigest(line[a:b - 1], 42) for a, b in spans], ">u8")
    ones = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">u8")[0])


def add_fingerprints(docs: DataFrame, shingle: int = 3, text_col: str = "text", name: str = "fingerprint") -> DataFrame:
    """``docs`` with the signed 64-bit fingerprint of each whole text; a column of that name is replaced."""
    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([text_fingerprint(x, shingle) for x in texts], np.uint64).view(np.int64))

    return docs.withColumn(name, fingerprints(text_col))


def joined_within(fingerprints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect the fingerprints (signed, distinct) exactly as all links of at most ``max_bits`` would: each
    group's smallest member with every other."""
    own = np.sort(fingerprints)
    bits = own.view(np.uint64)
    near = np.ones((len(own), len(own)), bool)
    for distances in np.bitwise_count(bits ^ _PIVOTS[:, None]).astype(np.int8):
        near &= np.abs(distances[:, None] - distances) <= max_bits
        if len(own) <= 4 or np.count_nonzero(near) <= 2 * len(own):
            break  # so few are cheaper to verify than to discard
    a, b = np.nonzero(near)
    near[a, b] = np.bitwise_count(bits[a] ^ bits[b]) <= max_bits
    links, free = [], np.ones(len(own), bool)
    for first in range(len(own)):
        if free[first]:
            group = edge = near[first] & free
            free &= ~group
            while (edge := near[edge].any(axis=0) & free).any():
                group, free = group | edge, free & ~edge
            links += [(int(own[first]), int(x)) for x in own[group][1:]]
    return links


def link_fingerprints(fingerprints: DataFrame, max_bits: int = 3, chunk: int = 1_024) -> DataFrame:
    """``u, v``: links that connect the distinct values of column ``fingerprint`` exactly as all pairs of at most
    ``max_bits`` differing bits would."""
    n_blocks = max_bits + 2
    edges = [64 * k // n_blocks for k in range(n_blocks + 1)]
    blocks = [sum(1 << b for b in range(edges[k], edges[k + 1])) for k in range(n_blocks)]
    masks = [np.uint64(a | b).view(np.int64).item() for a, b in combinations(blocks, 2)]
    keys = F.array(*(F.struct(F.lit(k).alias("pair"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits")) for k, m in enumerate(masks)))
    keyed = fingerprints.select("fingerprint", F.explode(keys).alias("key"))
    # Fingerprints of a crowded key are dealt to chunks; each meets every other chunk once.
    crowds = keyed.groupBy("key").agg(F.ceil(F.count("*") / chunk).cast("int").alias("chunks"), F.count("*").alias("n")).where("n > 1")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("chunks")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("chunks") - 1), lambda k: (k != F.col("own")) | (F.col("chunks") == 1))
    cells = (keyed.join(crowds, "key").withColumn("own", own).withColumn("other", F.explode(others))
             .groupBy("key", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"))
             .agg(F.collect_list("fingerprint").alias("fingerprints")).select("fingerprints"))

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["fingerprints"]
            flat, ends = lists.flatten().to_numpy(), np.cumsum(lists.value_lengths().to_numpy())
            links = [x for cell in np.split(flat, ends[:-1]) for x in joined_within(cell, max_bits)]
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["u", "v"])

    return cells.mapInArrow(linked, "u long, v long").distinct()


def group_near_copies(docs: DataFrame, shingle: int = 3, max_bits: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, text_hash, fingerprint, root, component_id`` for each row of ``docs``.

    ``component_id`` is the smallest id that a chain of links reaches, the row's own included; ids that are null don't
    count.  A null text has no words, and so links like an empty one.  Repeated rows and ids keep their
    own rows; other columns are ignored.  ``text_hash`` tells texts under one id apart, and ``root``, a
    fingerprint, components that have no id or the same smallest one.
    """
    checkpoint_root(docs.sparkSession)
    rows = (add_fingerprints(docs.select(F.col(id_col).alias("id"), F.xxhash64(F.coalesce(text_col, F.lit(""))).alias("text_hash"),
                                         F.col(text_col).alias("text")), shingle).drop("text").checkpoint())
    groups = rows.groupBy("fingerprint").agg(F.min("id").alias("least"))
    roots = component_roots(link_fingerprints(groups, max_bits))
    rooted = groups.join(roots, F.col("fingerprint") == F.col("node"), "left").withColumn("root", F.coalesce("root", "fingerprint"))
    components = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    found = rooted.join(components, "root").select("fingerprint", "root", "component_id")
    return rows.join(found, "fingerprint").select(F.col("id").alias(id_col), "text_hash", "fingerprint", "root", "component_id")


def drop_near_copies(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` (with ``doc_id, text``) with one document of each group of near copies: that with the smallest id, and
    of several texts under this id one.  One without an id stays only where its group has none with an id."""
    kept = (group_near_copies(docs, shingle, max_bits).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
            .groupBy("root").agg(F.min("component_id").alias("kept_id"), F.min("text_hash").alias("kept_hash")))
    same = F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.xxhash64(F.coalesce("text", F.lit(""))) == F.col("kept_hash"))
    return docs.join(kept, same).dropDuplicates(["kept_id", "kept_hash"]).select(docs["*"])
