"""Token operators against the tokenizer libraries, on small made-up texts."""

from __future__ import annotations

import os
import random
import tempfile
from collections import Counter

import numpy as np
import pytest

from millrace.llm.bpe_words import SPLIT_PATTERN, text_encoder
from millrace.llm.corpus_bpe import _Block, _unpack, decode_ids, encode_corpus, read_ranks
from millrace.llm.token_counts import count_text_tokens, count_tokens
from millrace.llm.token_files import ShardReader, read_checksums, write_token_files

# Nulls, empty and blank texts, repeated rows, a special string, unusual spaces, one very long word.
ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "It's  a test, isn't it?\n\n"), (4, "It's  a test, isn't it?\n\n"), (None, "no id"),
       (5, "ends <|endoftext|> here"), (6, "naïve 日本語 　 x²  🙂"), (7, "w" * 3_000), (8, "one two " * 900)]


@pytest.fixture(scope="module")
def tokenizers() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


@pytest.fixture(scope="module")
def docs(spark):
    # Columns whose names the operators use themselves.
    return spark.createDataFrame([(i, t, "x", 1) for i, t in ODD], "doc_id bigint, text string, id string, n_tokens int")


def library_ids(path, text):
    return text_encoder(path).tokenizer.encode(text or "", add_special_tokens=False).ids


def test_counts_match_the_library(docs, tokenizers):
    path = f"{tokenizers}/byte_bpe_50k.json"
    for chunk, overlap in ((65_536, 1_024), (100, 16)):
        got = Counter(tuple(r) for r in count_tokens(docs, path, chunk_chars=chunk, overlap=overlap).collect())
        want = Counter((i, len((t or "").encode()), n := len(library_ids(path, t)), n > 512) for i, t in ODD)
        assert got == want
    assert count_tokens(docs.limit(0), path).count() == 0


def test_spliced_chunks_match_whole_texts(tokenizers):
    encoder, made = text_encoder(f"{tokenizers}/byte_bpe_50k.json"), random.Random(5)
    parts = ["a", "bc ", "  ", "\n", "'ll", "<|endoftext|>", "é", "12", "!!", "word" * 12, " " * 25]
    for _ in range(200):
        text = "".join(made.choices(parts, k=made.randint(0, 60)))
        want = len(encoder.tokenizer.encode(text, add_special_tokens=False).ids)
        assert {count_text_tokens(encoder, text, c, o) for c, o in ((20, 20), (7, 30), (50, 16))} == {want}


def test_token_files_round_trip(spark, docs, tokenizers):
    path = f"{tokenizers}/byte_bpe_50k.json"
    index = write_token_files(docs, "file://" + tempfile.mkdtemp(prefix="token-files-"), path, seq_len=64)
    rows = sorted(index.collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, 1, 2, 3, 4, 4, 5, 6, 7, 8]
    assert [r.start for r in rows] == np.cumsum([0, *(r.n_tokens for r in rows)])[:-1].tolist()
    text_of = dict(ODD)
    for r in rows:
        assert ShardReader(r.path).ids(r.place, r.n_tokens).tolist() == [*library_ids(path, text_of[r.doc_id]), 0]
    assert read_checksums(index).count() == len(ODD)
    assert write_token_files(docs.limit(0), "file://" + tempfile.mkdtemp(prefix="token-files-"), path).count() == 0


def test_corpus_bpe_matches_the_library_and_decodes(docs, tokenizers):
    import tiktoken

    path = f"{tokenizers}/byte_bpe_50k.tiktoken"
    whole = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})
    for block in (4_000_000, 5):  # one block, and one for almost every text
        rows = decode_ids(encode_corpus(docs, path, block_words=block, parts=3), path).collect()
        got = Counter((r.doc_id, r.n_tokens, tuple(np.frombuffer(r.ids, "<u4").tolist()), bytes(r.decoded)) for r in rows)
        assert got == Counter((i, len(ids), tuple(ids), (t or "").encode()) for i, t in ODD for ids in [whole.encode_ordinary(t or "")])
    assert encode_corpus(docs.limit(0), path).count() == 0


def test_texts_of_a_block_travel_in_pieces(spark, tokenizers):
    path, made = f"{tokenizers}/byte_bpe_50k.tiktoken", random.Random(4)
    texts = ["".join(made.choices(["one", " two", " é", "\n", " 12"], k=made.randint(0, 90))) for _ in range(300)]
    block = _Block()
    for k, text in enumerate(texts):
        block.add(k, text)
    pieces = [row for row in block.rows(0, 3, piece_words=500) if row["place"]]
    assert len(pieces) > 10 and [k for row in pieces for k in row["doc_ids"]] == list(range(300))
    assert max(len(_unpack(row["numbers"])) for row in pieces) < 500 + 90
    rows = decode_ids(encode_corpus(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), path, piece_words=500), path).collect()
    assert {r.doc_id: bytes(r.decoded).decode() for r in rows} == dict(enumerate(texts))
