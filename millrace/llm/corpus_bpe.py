"""Byte-level BPE of a corpus that encodes each distinct word once.

1. Documents are read in blocks of some million words.  A block numbers its distinct words; its texts become
   sequences of those numbers, the words' positions.
2. The distinct words are exploded by hash, so every occurrence of a word in any block reaches one task, which
   encodes it once.  A word comes at most once from each block, so none is hot.
3. The ids return to their block, where the sequences put them back into place.

The sequences travel in pieces of some hundred thousand words, which follow the ids of their block.  So a task never holds
a block's texts at once, only its distinct words and one piece; step 2 is bounded by the number of parts.
"""

from __future__ import annotations

import base64
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from millrace.llm.bpe_words import SPLIT_PATTERN, split_words


@lru_cache(maxsize=1)
def read_ranks(rank_file: str) -> dict[bytes, int]:
    """The token bytes and ids of a rank file: a line for each token, its bytes in base64 and its id."""
    with open(rank_file, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=1)
def token_bytes(rank_file: str) -> dict[int, bytes]:
    """The bytes that each id of a rank file stands for."""
    return {rank: token for token, rank in read_ranks(rank_file).items()}


def _pack(numbers: np.ndarray) -> bytes:
    """Compress 32-bit numbers; equal bytes of neighbours lie together."""
    return zstandard.compress(np.ascontiguousarray(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes(), 1)


def _unpack(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1).T).view("<u4").ravel()


def _pack_words(words: list[str]) -> dict[str, bytes]:
    spelled = [w.encode() for w in words]
    return {"sizes": _pack(np.array([len(w) for w in spelled])), "words": zstandard.compress(b"".join(spelled), 3)}


def _unpack_words(row: dict) -> list[str]:
    spelled, ends = zstandard.decompress(row["words"]), np.cumsum(_unpack(row["sizes"])).tolist()
    return [spelled[a:b].decode() for a, b in zip([0, *ends], ends, strict=False)]


class _Block:
    """Texts as numbers of their distinct words."""

    def __init__(self):
        self.numbers = defaultdict()  # word -> number, in order of first use
        self.numbers.default_factory = self.numbers.__len__
        self.ids, self.texts, self.n_words = [], [], 0

    def add(self, doc_id, text: str | None) -> None:
        words = split_words(text or "")
        self.ids.append(doc_id)
        self.texts.append(np.fromiter(map(self.numbers.__getitem__, words), np.uint32, len(words)))
        self.n_words += len(words)

    def pieces(self, piece_words: int) -> Iterator[slice]:
        """Consecutive texts of about so many words."""
        begin, n_words = 0, 0
        for end, text in enumerate(self.texts, 1):
            n_words += len(text)
            if n_words >= piece_words or end == len(self.texts):
                yield slice(begin, end)
                begin, n_words = end, 0

    def rows(self, block: int, parts: int, piece_words: int) -> Iterator[dict]:
        """A row for each part with its words and their numbers, at place 0, and one for each piece of the texts, from place 1 on."""
        # Frequent words get small numbers, which compress better.
        pieces, uses = list(self.pieces(piece_words)), np.zeros(len(self.numbers), np.int64)
        for piece in pieces:
            uses += np.bincount(np.concatenate(self.texts[piece]), minlength=len(uses))
        by_use = np.argsort(-uses, kind="stable")
        rank = np.empty(len(by_use), np.uint32)
        rank[by_use] = np.arange(len(by_use))
        words = np.array(list(self.numbers), object)[by_use]
        part_of = np.fromiter((hash_word(w) % parts for w in words), np.int64, len(words))
        order = np.argsort(part_of, kind="stable")
        found, starts = np.unique(part_of[order], return_index=True)
        for p, own in zip(found, np.split(order, starts[1:]) if len(found) else [], strict=True):
            yield {"block": block, "place": 0, "part": int(p), "numbers": _pack(own)} | _pack_words(words[own].tolist())
        for place, piece in enumerate(pieces, 1):
            texts = self.texts[piece]
            yield {"block": block, "place": place, "part": (block + place) % parts, "doc_ids": self.ids[piece],
                   "sizes": _pack(np.array([len(t) for t in texts])), "numbers": _pack(rank[np.concatenate(texts)])}


class _WordIds:
    """The ids of a block's words one after another, and where those of each word start."""

    def __init__(self, rows: list[dict]):
        numbers, sizes, flat = ([_unpack(row[name]) for row in rows] for name in ("numbers", "sizes", "word_ids"))
        self.flat = np.concatenate([*flat, np.zeros(0, np.uint32)])
        self.starts, self.counts = np.zeros((2, sum(map(len, numbers))), np.int64)
        if rows:
            own, sizes = np.concatenate(numbers), np.concatenate(sizes)
            self.starts[own], self.counts[own] = np.cumsum(sizes, dtype=np.int64) - sizes, sizes

    def of_text(self, words: np.ndarray) -> bytes:
        n_ids = self.counts[words]
        ends = np.cumsum(n_ids)
        return self.flat[np.repeat(self.starts[words] - ends + n_ids, n_ids) + np.arange(n_ids.sum())].astype("<u4").tobytes()


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """The rows one by one; a batch is never copied whole."""
    for batch in batches:
        for k in range(batch.num_rows):
            yield batch.slice(k, 1).to_pylist()[0]


def hash_word(word: str) -> int:
    """A hash that is the same in every process."""
    return int.from_bytes(word.encode()[-8:], "little") * 0x9E3779B97F4A7C15 % (1 << 64) >> 24


def encode_corpus(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text",
                  block_words: int = 4_000_000, parts: int | None = None, piece_words: int = 200_000) -> DataFrame:
    """``id_col, n_tokens, ids`` for each row of ``docs``; ``ids`` are little-endian unsigned 32-bit integers.

    Each match of the split pattern is encoded by itself by the ranks of ``rank_file``, without special tokens.  A null
    text counts as empty and has no ids.  Repeated rows and repeated or null ids keep their own rows; other
    columns are ignored.  ``parts`` is the number of parts that share the distinct words, by default the session's
    number of shuffle partitions.
    """
    spark = docs.sparkSession
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.spark_partition_id().alias("partition"))
    id_type = rows.schema["id"].dataType.simpleString()
    exploded_type = f"block long, place int, part int, doc_ids array<{id_type}>, sizes binary, numbers binary, words binary"
    exploded_schema = _arrow_schema(spark, exploded_type)

    def exploded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed() -> Iterator[pa.RecordBatch]:
            for row in block.rows((partition << 24) + made, parts, piece_words):
                yield pa.RecordBatch.from_pylist([row], exploded_schema)

        block, made, partition = _Block(), 0, 0
        for batch in batches:
            for doc_id, text, partition in zip(batch["id"].to_pylist(), batch["text"], batch["partition"].to_pylist(), strict=True):
                block.add(doc_id, text.as_py())
                if block.n_words >= block_words:
                    yield from packed()
                    block, made = _Block(), made + 1
        if block.ids:
            yield from packed()

    encoded_type = f"block long, place int, doc_ids array<{id_type}>, sizes binary, numbers binary, word_ids binary"
    encoded_schema = _arrow_schema(spark, encoded_type)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        encoder = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(rank_file), special_tokens={})
        part, ids = None, {}
        for row in _rows(batches):
            if row["part"] != part:
                part, ids = row["part"], {}
            if row["words"] is not None:
                words = _unpack_words(row)
                for word in words:
                    if word not in ids:
                        ids[word] = encoder.encode_ordinary(word)
                own = [ids[w] for w in words]
                row |= {"sizes": _pack(np.array([len(x) for x in own])), "word_ids": _pack(np.array([i for x in own for i in x]))}
            del row["part"], row["words"]
            yield pa.RecordBatch.from_pylist([row], encoded_schema)

    def reassembled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, word_ids = None, [], None
        for row in _rows(batches):
            if row["block"] != block:
                block, held, word_ids = row["block"], [], None
            if not row["place"]:
                held.append(row)
                continue
            if word_ids is None:
                word_ids, held = _WordIds(held), []
            words, doc_ids = _unpack(row["numbers"]), row["doc_ids"]
            ends = np.cumsum(_unpack(row["sizes"]), dtype=np.int64).tolist()
            spans = list(zip([0, *ends], ends, strict=False))
            for k in range(0, len(doc_ids), 100):
                ids = [word_ids.of_text(words[a:b]) for a, b in spans[k:k + 100]]
                yield pa.RecordBatch.from_pydict({"id": doc_ids[k:k + 100], "n_tokens": [len(x) // 4 for x in ids], "ids": ids}, result_schema)

    result_type = f"id {id_type}, n_tokens long, ids binary"
    result_schema = _arrow_schema(spark, result_type)
    return (rows.mapInArrow(exploded, exploded_type)
            .repartition(parts, "part").sortWithinPartitions("part").mapInArrow(encoded, encoded_type)
            .repartition(parts, "block").sortWithinPartitions("block", "place").mapInArrow(reassembled, result_type).withColumnRenamed("id", id_col))


def _arrow_schema(spark: SparkSession, columns: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(spark.createDataFrame([], columns).schema)


def decode_ids(encoded: DataFrame, rank_file: str) -> DataFrame:
    """Adds ``decoded``, the bytes that the row's ``ids`` stand for.

    The ids are joined to the table of token bytes, which has a row for each token of the vocabulary and so
    fits every task.  A null in ``ids`` counts as no ids.
    """
    columns = StructType([*(field for field in encoded.schema if field.name != "decoded"), StructField("decoded", BinaryType())])

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = token_bytes(rank_file)
        for batch in batches:
            for k in range(0, batch.num_rows, 100):  # results of few rows at a time
                own = batch.slice(k, 100)
                texts = [b"".join(map(tokens.__getitem__, np.frombuffer(x.as_py() or b"", "<u4").tolist())) for x in own["ids"]]
                yield own.append_column("decoded", pa.array(texts, pa.binary()))

    return encoded.drop("decoded").mapInArrow(decoded, columns)
