"""Periodic stretches of words, such as a phrase that a page repeats again and again.

A run is a stretch of words with a smallest period q, at least 2 * q words long, that no neighbouring word extends.  Its
first occurrence and the one q words later are a maximal pair: two equal strings that differ in the word before them and in
the word behind them.  So no stretch is ever extended word by word:

1. Suffixes that share their first words with another suffix of the same text are sorted, each with the length that it has
   in common with the one before it.
2. The tree of those common lengths is walked bottom-up.  A node joins the sorted places of its children.  Two places that
   become neighbours there are equal up to the node's length and differ behind it.
3. They are a run if the words before them differ and their distance is at most the length they have in common.  Places in
   between would have made the distance smaller, so it is the smallest period.

Smaller lists join larger ones and only neighbours are looked at, so a text of n words takes O(n log n) steps.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def repeated_starts(words: np.ndarray, length: int) -> np.ndarray:
    """The places of ``words`` where a string of ``length`` words starts whose hash occurs twice."""
    if len(words) < length:
        return np.zeros(0, np.int64)
    hashes = np.zeros(len(words) - length + 1, np.uint64)
    for k in range(length):
        hashes = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + words[k:k + len(hashes)].astype(np.uint64)
    order = np.argsort(hashes, kind="stable")
    same = np.diff(hashes[order]) == 0
    return np.sort(order[np.r_[False, same] | np.r_[same, False]])


def sort_suffixes(words: np.ndarray, starts: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """``starts`` in the order of their suffixes, and for each the number of words that its suffix has in common with the one
    before it.  Any two places that share ``shortest`` words are in ``starts``; less in common than that may count as nothing.

    Prefixes of doubling length are ranked.  Only suffixes that still agree with another one are looked at again.
    """
    inside = np.zeros(len(words) + 1, np.int64)  # what suffixes have in common ends at most ``shortest`` words behind the last start
    inside[starts] = 1
    np.subtract.at(inside, np.minimum(starts + shortest, len(words)), 1)
    places = np.flatnonzero(np.cumsum(inside[:-1]))
    ranks = np.arange(len(words), 2 * len(words), dtype=np.int32)  # all other places have ranks of their own
    ranks[places] = 0
    left, behind, levels = places, words[places], []
    while len(left):
        order = np.lexsort((behind, ranks[left]))
        left, behind, old = left[order], behind[order], ranks[left[order]]
        new_group = np.r_[True, old[1:] != old[:-1]]
        first = new_group | np.r_[True, behind[1:] != behind[:-1]]
        group, own = (np.maximum.accumulate(np.where(x, np.arange(len(left)), 0)) for x in (new_group, first))
        ranks[left] = old + own - group
        levels.append(ranks.copy())
        left = left[~(first & np.r_[first[1:], True])]
        next_word = left + (1 << len(levels) - 1)
        behind = np.where(next_word < len(words), ranks[np.minimum(next_word, len(words) - 1)], -1)
    order = starts[np.argsort(ranks[starts])]
    common, a, b = np.zeros(len(order), np.int64), order[:-1].copy(), order[1:].copy()
    for k in range(len(levels) - 1, -1, -1):
        both = np.maximum(a, b) < len(words)
        step = (both & (levels[k][np.where(both, a, 0)] == levels[k][np.where(both, b, 0)])).astype(np.int64) << k
        common[1:] += step
        a, b = a + step, b + step
    return order, common


def find_runs(words: np.ndarray, min_length: int) -> list[tuple[int, int, int]]:
    """``start, length, period`` of each run of at least ``min_length`` words, by start and period; equal words have equal numbers."""
    shortest = (min_length + 1) // 2  # what a run's two occurrences have in common, at least
    order, common = sort_suffixes(words, repeated_starts(words, shortest), shortest)
    before = np.r_[-1, words[:-1]].tolist()  # the class of each place: the word to its left
    found = []

    def compare(first: int, second: int, length: int) -> None:
        period = second - first
        if period <= length and before[first] != before[second] and period + length >= min_length:
            found.append((first, period + length, period))

    def join(own: list[int], other: list[int], length: int) -> list[int]:
        """The places of both children of a node, after a look at those that become neighbours."""
        few, many = (own, other) if len(own) < len(other) else (other, own)
        for last, place, following in zip([-1, *few], few, [*few[1:], len(words)], strict=False):
            k = bisect(many, place)
            if k and many[k - 1] > last:
                compare(many[k - 1], place, length)
            if k < len(many) and many[k] < following:
                compare(place, many[k], length)
        if 8 * len(few) > len(many):
            return sorted(many + few)
        for place in few:
            insort(many, place)
        return many

    open_nodes, places = [], []
    for place, length in zip([*order.tolist(), -1], [*common.tolist(), 0], strict=True):
        while open_nodes and open_nodes[-1][0] >= max(length, shortest):
            node_length, siblings = open_nodes.pop()
            places = join(siblings, places, node_length)
        if length < shortest:
            open_nodes = []
        else:
            open_nodes.append((length, places))
        places = [place]
    return sorted(found, key=lambda run: (run[0], run[2]))


def _without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words, less those behind the first period of a run, joined by spaces."""
    kept, end = [], 0
    for a, b in sorted((start + period, start + length) for start, length, period in runs):
        if b > end:
            kept += words[end:max(a, end)]
            end = b
    return b" ".join(kept + words[end:] if runs else words)


def find_periodic_runs(docs: DataFrame, min_length: int = 12, id_col: str = "doc_id", text_col: str = "text",
                       block_words: int = 200_000) -> DataFrame:
    """``id_col, runs, collapsed`` for each row of ``docs``.

    ``runs`` holds ``start, length, period`` in words, counted from 0, of each run of at least ``min_length`` words, ordered by
    start and period.  ``collapsed`` is the text without the words that a run repeats: only its first period stays.  The words
    are joined by single spaces.  Words are separated by ASCII white space.

    A null text counts as empty and has no runs; so does a text shorter than ``min_length``.  Repeated rows are treated alike,
    each by itself; other columns are ignored.  Texts are read whole, and short ones together, up to ``block_words`` words at a
    time, so a task holds one such block or one longer text.  No rows are shuffled.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    run_type = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))

    def block_result(ids: list[pa.Scalar], texts: list[list[bytes]], id_type: pa.DataType) -> pa.RecordBatch:
        numbers, n_words, names = [], 0, {}
        for words in texts:  # texts share no numbers, so no run crosses their borders
            names = dict.fromkeys(words)
            names = dict(zip(names, range(n_words, n_words + len(names)), strict=True))
            numbers.append(np.fromiter(map(names.__getitem__, words), np.int64, len(words)))
            n_words += len(words)
        starts = np.cumsum([0, *map(len, texts)])
        runs = [[] for _ in texts]
        for start, length, period in find_runs(np.concatenate(numbers), min_length):
            owner = int(np.searchsorted(starts, start, "right")) - 1
            runs[owner].append((start - int(starts[owner]), length, period))
        collapsed = pa.array([_without_repeats(*own) for own in zip(texts, runs, strict=True)], pa.binary()).cast(pa.string())
        flat = [run for own in runs for run in own]
        values = pa.StructArray.from_arrays([pa.array([run[k] for run in flat], pa.int64()) for k in range(3)], fields=list(run_type.value_type))
        ends = pa.array(np.cumsum([0, *map(len, runs)]), pa.int32())
        return pa.RecordBatch.from_arrays([pa.array(ids, id_type), pa.ListArray.from_arrays(ends, values, type=run_type), collapsed], ["id", "runs", "collapsed"])

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, n_words = [], [], 0
            for own_id, text in zip(batch["id"].to_pylist(), batch["text"], strict=True):
                ids.append(own_id)
                texts.append(text.as_py().split())
                n_words += len(texts[-1])
                if n_words >= block_words:
                    yield block_result(ids, texts, batch["id"].type)
                    ids, texts, n_words = [], [], 0
            if ids:
                yield block_result(ids, texts, batch["id"].type)

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(found, f"id {id_type}, runs array<struct<start: long, length: long, period: long>>, collapsed string").withColumnRenamed("id", id_col)
