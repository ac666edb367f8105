"""Token counts of whole texts, with huge texts encoded in overlapping chunks.

A text longer than ``chunk_chars`` is encoded chunk by chunk, each chunk reaching ``overlap`` characters into
the next, so no call ever holds the tokens of a huge text.  Neighbouring chunks are spliced at a
word start that both found.  Such a start is stable: the left chunk found it with the text on both
sides in view, and the split pattern looks only forward, so from there on the right chunk's words are
those of the whole text.  Where an overlap has no common word start (one word longer than the
overlap), the overlap is widened until there is one or the text ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.bpe_words import TextEncoder, text_encoder


def _encoded(encoder: TextEncoder, text: str, begin: int, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The places in ``text`` where words of ``text[begin:end]`` start, its end included, and the number of
    tokens before each."""
    words = encoder.words(text[begin:end])
    places = np.cumsum([begin, *map(len, words)])
    tokens = np.cumsum([0, *(len(encoder.ids[w]) // encoder.dtype.itemsize for w in words)])
    return places, tokens


def count_text_tokens(encoder: TextEncoder, text: str | None, chunk_chars: int, overlap: int) -> int:
    """The number of tokens of one text."""
    if not text or len(text) <= chunk_chars + overlap:
        return len(encoder.encode(text)) // encoder.dtype.itemsize
    # So close to a cut end, a word's end may depend on text that the chunk doesn't hold.
    unsure = 2 + max(map(len, encoder.special), default=0)
    total, proven = 0, 0
    begin, left = 0, _encoded(encoder, text, 0, chunk_chars + overlap)
    for start in range(chunk_chars, len(text), chunk_chars):
        width = overlap
        while True:
            end = min(start + width, len(text))
            if width > overlap:
                left = _encoded(encoder, text, begin, end)
            right = _encoded(encoder, text, start, min(max(start + chunk_chars + overlap, end), len(text)))
            common = np.intersect1d(left[0], right[0])
            common = common[(common >= max(proven, start)) & (common <= end - unsure)]
            if common.size or end == len(text):
                break
            width *= 4
        if not common.size:  # the left chunk has reached the end of the text
            break
        counted = left[1][np.searchsorted(left[0], [proven, common[0]])]
        total += int(counted[1] - counted[0])
        proven, begin, left = int(common[0]), start, right
    return total + int(left[1][-1] - left[1][np.searchsorted(left[0], proven)])


def count_tokens(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                 limit: int = 512, chunk_chars: int = 65_536, overlap: int = 1_024) -> DataFrame:
    """``id_col, n_bytes, n_tokens, over_limit`` for each row of ``docs``.

    ``tokenizer_file`` is a byte-level BPE file of the tokenizers library, readable on every executor.
    No special tokens are added; special strings inside a text count as one token.  ``n_bytes`` is the
    text's length in UTF-8 and ``over_limit`` tells whether it has more than ``limit`` tokens.  A null
    text counts as empty: no bytes, no tokens.  Repeated rows and repeated or null ids each keep their
    own row; other columns of ``docs`` are ignored.  One pass over the rows, without a shuffle.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_file)
        for batch in batches:
            tokens = [count_text_tokens(encoder, text.as_py(), chunk_chars, overlap) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["id"], batch["n_bytes"], pa.array(tokens, pa.int64())],
                                             ["id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(counted, f"id {id_type}, n_bytes long, n_tokens long")
            .select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))
