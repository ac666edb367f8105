"""Token ids in Arrow files of equal-length sequences.

The ids of all documents, each followed by an end id, form one stream in ascending order of the
document id.  The stream is cut into shards, one Arrow file each, whose rows are fixed-size lists: a
sequence of ``seq_len`` ids and a mask that is false only on the padding behind a shard's last id.
Every sequence has the same length, so a reader that maps a file into memory finds token ``i`` of a shard at
place ``i`` of the column's one flat buffer, without parsing or copying.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.bpe_words import text_encoder
from millrace.session import checkpoint_root


class _ShardWriter:
    """Writes ids to an Arrow file in record batches of ``rows`` sequences."""

    def __init__(self, path: str, dtype: np.dtype, seq_len: int, rows: int = 512):
        store, name = fs.FileSystem.from_uri(path)
        self.seq_len, self.most, self.dtype = seq_len, seq_len * rows, dtype
        self.schema = pa.schema([("ids", pa.list_(pa.from_numpy_dtype(dtype), seq_len)), ("mask", pa.list_(pa.bool_(), seq_len))])
        self.sink = store.open_output_stream(name)
        self.file = pa.ipc.new_file(self.sink, self.schema)
        self.waiting, self.n_waiting = [], 0

    def add(self, ids: bytes) -> None:
        self.waiting.append(ids)
        self.n_waiting += len(ids) // self.dtype.itemsize
        if self.n_waiting >= self.most:
            self._write(self.n_waiting // self.most * self.most)

    def _write(self, n: int) -> None:
        """Write the first ``n`` waiting ids, padded to whole sequences."""
        ids = np.frombuffer(b"".join(self.waiting), self.dtype)
        self.waiting, self.n_waiting = [ids[n:].tobytes()], len(ids) - n
        for part in np.split(ids[:n], range(self.most, n, self.most)):
            padding = -len(part) % self.seq_len
            mask = np.ones(len(part) + padding, bool)
            mask[len(part):] = False
            self.file.write_batch(pa.RecordBatch.from_arrays(
                [pa.FixedSizeListArray.from_arrays(pa.array(x), self.seq_len) for x in (np.pad(part, (0, padding)), mask)],
                schema=self.schema))

    def close(self) -> None:
        if self.n_waiting:
            self._write(self.n_waiting)
        self.file.close()
        self.sink.close()


class ShardReader:
    """Random access to the ids of a shard; a local file is mapped into memory, not read."""

    def __init__(self, path: str):
        store, name = fs.FileSystem.from_uri(path)
        source = pa.memory_map(name) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(name)
        self.file = pa.ipc.open_file(source)
        self.seq_len = self.file.schema.field("ids").type.list_size
        self.batch_ids = self.file.get_batch(0).num_rows * self.seq_len if self.file.num_record_batches else 0

    def ids(self, start: int, n: int) -> np.ndarray:
        """``n`` ids from place ``start`` of the shard on.  All record batches but the last are equally long."""
        parts = []
        while n:
            k, at = divmod(start, self.batch_ids)
            flat = self.file.get_batch(k).column("ids").flatten().to_numpy()
            parts.append(flat[at:at + n])
            start, n = start + len(parts[-1]), n - len(parts[-1])
        return parts[0] if len(parts) == 1 else np.concatenate(parts) if parts else np.empty(0, np.uint32)


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, id_col: str = "doc_id",
                      text_col: str = "text", end_id: int = 0, seq_len: int = 2_048) -> DataFrame:
    """Write the ids of ``docs`` below ``folder`` and return the index: ``id_col, shard, path, place, n_tokens,
    start``, a row for each document.

    ``folder`` is a URI or path that every executor can write.  ``place`` is where the document's ids begin in
    its shard, ``start`` where they begin in the whole stream.  Null ids come first; rows with equal ids follow
    in the order of their texts.  A null or empty text has the end id only.  Other columns are ignored;
    without rows there are no files.  Each attempt of a task writes a file of its own name, and only
    files named in the index belong to the stream, so a task that runs again does no harm.
    """
    checkpoint_root(docs.sparkSession)

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_file)
        end = np.array([end_id], encoder.dtype).tobytes()
        shard = path = writer = None
        place = 0
        for batch in batches:
            if not batch.num_rows:
                continue
            if writer is None:
                shard, path = batch["shard"][0].as_py(), f"{folder}/tokens-{uuid.uuid4().hex}.arrow"
                writer = _ShardWriter(path, encoder.dtype, seq_len)
            places, counts = [], []
            for text in batch["text"]:
                writer.add(ids := encoder.encode(text.as_py()) + end)
                places.append(place)
                counts.append(len(ids) // encoder.dtype.itemsize)
                place += counts[-1]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array([shard] * len(places), pa.int32()), pa.array([path] * len(places), pa.string()),
                 pa.array(places, pa.int64()), pa.array(counts, pa.int64())], ["id", "shard", "path", "place", "n_tokens"])
        if writer:
            writer.close()

    store, name = fs.FileSystem.from_uri(folder)
    store.create_dir(name, recursive=True)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    index = (rows.repartitionByRange("id", F.xxhash64("text")).sortWithinPartitions("id", F.xxhash64("text"), "text")
             .withColumn("shard", F.spark_partition_id())
             .mapInArrow(written, f"id {id_type}, shard int, path string, place long, n_tokens long").checkpoint())
    # One row for each shard: the ids in all shards before it.
    before = (index.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
              .select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("before")))
    return (index.join(F.broadcast(before), "shard")
            .select(F.col("id").alias(id_col), "shard", "path", "place", "n_tokens", (F.col("before") + F.col("place")).alias("start")))


def read_checksums(index: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``id_col, start, n_tokens, ids_crc32`` of each document in an index of ``write_token_files``, read from its
    files.  The checksum is the CRC-32 of the ids as little-endian unsigned 32-bit integers."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = reader = None
        for batch in batches:
            sums = []
            for at, place, n in zip(*(batch[c].to_pylist() for c in ("path", "place", "n_tokens")), strict=True):
                if at != path:
                    path, reader = at, ShardReader(at)
                sums.append(zlib.crc32(reader.ids(place, n).astype("<u4").tobytes()))
            yield pa.RecordBatch.from_arrays([batch["id"], batch["start"], batch["n_tokens"], pa.array(sums, pa.int64())],
                                             ["id", "start", "n_tokens", "ids_crc32"])

    id_type = index.schema[id_col].dataType.simpleString()
    # The index is small but what it names is not, so its partitions are not to be merged.
    n_tasks = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (index.withColumnRenamed(id_col, "id").repartition(n_tasks, "path").sortWithinPartitions("path", "place")
            .mapInArrow(read, f"id {id_type}, start long, n_tokens long, ids_crc32 long").withColumnRenamed("id", id_col))
