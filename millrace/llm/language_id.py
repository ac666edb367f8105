"""The language of texts, told by which languages contain their character n-grams.

All languages share one Bloom filter that is sliced by bits: every slot holds a bit for each language.  The slots of an n-gram,
joined by AND, are the mask of all languages that contain it, so one look-up asks for all languages at once.  The bits of
a text's n-grams are summed for each language.  A filter also finds n-grams that were never put in; how often follows from the
share of its bits that are set, and the sums are corrected for it.  The language that contains most of a text's n-grams is the
text's own.

A language contains an n-gram if its texts use it often enough compared with the language that uses it most.  So
a foreign name or quotation, which any large collection holds, doesn't make an n-gram part of the language.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: The result for texts without a letter.
UNKNOWN = "und"
#: Lengths of the n-grams in characters; a word's start and end count as one each.
LENGTHS = (3, 4)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Per code point: 2 for letters, 1 for marks that combine with them, 0 for all else."""
    kinds = {"L": 2, "M": 1}
    return np.fromiter((kinds.get(unicodedata.category(chr(c))[0], 0) for c in range(sys.maxunicode + 1)), np.uint8, sys.maxunicode + 1)


def text_grams(texts: list[str], block: int = 1 << 19) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The hashes of all n-grams and the number of the text that each stands in, some texts at a time.

    Case doesn't matter, and anything but letters separates words.  A text longer than ``block`` characters is read in pieces.
    """
    pieces, size = [], 0
    for k, text in enumerate(texts):
        for begin in range(0, len(text), block):
            pieces.append((k, text[begin:begin + block].lower()))
            size += len(pieces[-1][1]) + 1
            if size >= block:
                yield _piece_grams(pieces)
                pieces, size = [], 0
    if pieces:
        yield _piece_grams(pieces)


def _piece_grams(pieces: list[tuple[int, str]]) -> tuple[np.ndarray, np.ndarray]:
    codes = np.frombuffer("\n".join(["", *(text for _, text in pieces), ""]).encode("utf-32-le", "surrogatepass"), "<u4")
    owners = np.repeat([k for k, _ in pieces], [len(text) + 1 for _, text in pieces])
    owners = np.r_[owners[:1], owners]
    inside = _letters()[codes] > 0
    kept = inside | np.r_[False, inside[:-1]] | np.r_[True, np.zeros(len(codes) - 1, bool)]  # words, with one sign between them
    codes, owners, inside = np.where(inside, codes, 0)[kept].astype(np.uint64), owners[kept], inside[kept]
    hashes, found = [], []
    for length in LENGTHS:
        n = len(codes) - length + 1
        if n <= 0:
            continue
        whole = np.ones(n, bool)
        for k in range(1, length - 1):
            whole &= inside[k:k + n]
        gram = np.full(n, length, np.uint64)
        for k in range(length):
            gram = (gram ^ (gram >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + codes[k:k + n]
        gram *= np.uint64(0xBF58476D1CE4E5B9)
        hashes.append((gram ^ (gram >> np.uint64(32)))[whole])
        found.append(owners[1:n + 1][whole])  # the second sign is always part of the gram's word
    return np.concatenate(hashes or [np.zeros(0, np.uint64)]), np.concatenate(found or [np.zeros(0, np.int64)])


def gram_slots(grams: np.ndarray, n_slots: int) -> list[np.ndarray]:
    """The two slots of each n-gram in a filter whose number of slots is a power of two."""
    return [((grams >> np.uint64(shift)) & np.uint64(n_slots - 1)).astype(np.int64) for shift in (0, 32)]


@dataclass(frozen=True)
class LanguageFilter:
    """``slots`` has a row of bits for each slot, and in it a bit for each of the ``languages``, the most frequent first."""

    languages: list[str]
    slots: np.ndarray

    def false_rates(self) -> np.ndarray:
        """How often each language's filter finds an n-gram that isn't in it."""
        step = max(len(self.slots) >> 4, 1)
        filled = sum(np.unpackbits(self.slots[k:k + step], axis=1).sum(axis=0, dtype=np.int64) for k in range(0, len(self.slots), step))
        return (filled[:len(self.languages)] / len(self.slots)) ** 2

    def shares(self, texts: list[str]) -> np.ndarray:
        """For each text and language, the share of the text's n-grams that the language contains."""
        counts, totals = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        for grams, owners in text_grams(texts):
            first, second = gram_slots(grams, len(self.slots))
            masks = self.slots[first] & self.slots[second]
            totals += np.bincount(owners, minlength=len(texts))
            for k in range(len(self.languages)):
                counts[:, k] += np.bincount(owners, masks[:, k // 8] >> (7 - k % 8) & 1, len(texts))
        false = self.false_rates()
        return np.clip((counts / np.maximum(totals, 1)[:, None] - false) / np.maximum(1 - false, 1e-9), 0, 1)


def train_languages(docs: DataFrame, most: int = 5_000, n_slots: int = 1 << 20, least_use: float = 0.2, id_col: str = "doc_id", text_col: str = "text",
                    lang_col: str = "lang") -> LanguageFilter:
    """Learn the filter from the labelled ``docs``: from all of them, or from ``most`` of each language, chosen by a hash.

    A language contains an n-gram if at least two of its texts have it, and their share is at least ``least_use`` of the
    largest such share in any language.  Rows without a language or a text are left out.  Without any others, the filter has no
    languages.  What reaches Spark's driver are the bits that are set, at most ``n_slots`` for each language.
    """
    rows = (docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"), F.xxhash64(id_col, text_col).alias("draw"))
            .where("text IS NOT NULL AND lang IS NOT NULL"))
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(sizes, key=lambda x: (-sizes[x], x))
    slots = np.zeros((n_slots, max(-(-len(languages) // 8), 1)), np.uint8)
    if not languages:
        return LanguageFilter([], slots)
    known = F.broadcast(docs.sparkSession.createDataFrame(
        [(x, k, min(sizes[x], most), min(1.0, 1.5 * most / sizes[x])) for k, x in enumerate(languages)], "lang string, k int, size long, part double"))
    # Most rows that can't be among the first ones leave before they are sorted.
    drawn = (rows.join(known, "lang").where(F.col("draw") / 2.0 ** 64 + 0.5 <= F.col("part"))
             .withColumn("nth", F.row_number().over(Window.partitionBy("k").orderBy("draw"))).where(F.col("nth") <= most).select("text", "k"))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages_of = batch["k"].to_numpy()
            for grams, owners in text_grams(batch["text"].to_pylist()):
                # Each text counts once for an n-gram, however often it has it.
                order = np.lexsort((owners, grams))
                grams, owners = grams[order], owners[order]
                new = np.r_[True, (grams[1:] != grams[:-1]) | (owners[1:] != owners[:-1])][:len(grams)]
                yield pa.RecordBatch.from_arrays([pa.array(grams[new].view(np.int64)), pa.array(languages_of[owners[new]])], ["gram", "k"])

    drawn = drawn.repartition(docs.sparkSession.sparkContext.defaultParallelism)
    uses = drawn.mapInArrow(counted, "gram long, k int").groupBy("gram", "k").agg(F.count("*").alias("n"))
    kept = (uses.where("n > 1").join(known.select("k", "size"), "k").withColumn("share", F.col("n") / F.col("size"))
            .withColumn("top", F.max("share").over(Window.partitionBy("gram"))).where(F.col("share") >= least_use * F.col("top")))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = np.concatenate(gram_slots(batch["gram"].to_numpy().view(np.uint64), n_slots))
            yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(np.tile(batch["k"].to_numpy(), 2))], ["slot", "k"])

    found = kept.select("gram", "k").mapInArrow(placed, "slot long, k int").distinct().toArrow()
    at, k = found["slot"].to_numpy(), found["k"].to_numpy()
    np.bitwise_or.at(slots, (at, k // 8), (128 >> k % 8).astype(np.uint8))
    return LanguageFilter(languages, slots)


def identify_languages(docs: DataFrame, model: LanguageFilter, text_col: str = "text", lang_col: str = "lang_pred", score_col: str = "lang_score") -> DataFrame:
    """``docs`` with the language of each whole text in ``lang_col``, and in ``score_col`` that language's part of all
    languages' shares, from 0 to 1.

    A null text, or one without a letter, is of unknown language (``und``) with score 0; so is every text if the model knows no
    languages.  Where several languages contain equally many n-grams, the most frequent one is taken.  Columns of these
    names are replaced.  One pass over the rows, without a shuffle.
    """
    @F.pandas_udf("language string, score double")
    def identified(texts: pd.Series) -> pd.DataFrame:
        own = [x or "" for x in texts]
        if not model.languages:
            return pd.DataFrame({"language": [UNKNOWN] * len(own), "score": 0.0})
        shares = model.shares(own)
        best = shares.argmax(axis=1)
        score = shares[np.arange(len(own)), best] / np.maximum(shares.sum(axis=1), 1e-12)
        known = np.array([any(map(str.isalpha, x)) for x in own], bool)
        return pd.DataFrame({"language": np.where(known, np.array(model.languages, object)[best], UNKNOWN), "score": np.where(known, score, 0.0)})

    return (docs.drop(lang_col, score_col).withColumn("_found", identified(text_col))
            .withColumns({lang_col: F.col("_found.language"), score_col: F.col("_found.score")}).drop("_found"))
