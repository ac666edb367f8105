"""Byte-level BPE encoding of whole texts with the ``tokenizers`` library, one distinct word at a time.

Byte-level BPE cuts a text into words by a fixed pattern and merges bytes only inside a word.  Natural
text repeats its words, so each Python worker keeps the ids of the words it has met and asks the
library's BPE model only for new ones.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import regex

#: The split pattern of byte-level BPE vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The same pattern for texts of Latin-1 characters only, which the standard library splits faster.
_LETTERS, _NUMBERS, _SPACES = "A-Za-zªµºÀ-ÖØ-öø-ÿ", "0-9²³¹¼-¾", "\t-\r \x85\xa0"
_LATIN_PATTERN = (SPLIT_PATTERN.replace(r"[^\s\p{L}\p{N}]", f"[^{_SPACES}{_LETTERS}{_NUMBERS}]")
                  .replace(r"\p{L}", f"[{_LETTERS}]").replace(r"\p{N}", f"[{_NUMBERS}]")
                  .replace(r"\S", f"[^{_SPACES}]").replace(r"\s", f"[{_SPACES}]"))
_split_latin = re.compile(_LATIN_PATTERN).findall
_split_any = regex.compile(SPLIT_PATTERN).findall


def split_words(text: str) -> list[str]:
    """Every match of the split pattern, in order; together they are the text."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return _split_any(text)
    return _split_latin(text)


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary: printable
    Latin-1 characters stand for themselves, the other bytes take the characters from 256 on."""
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return {b: chr(b) if b in own else chr(next(others)) for b in range(256)}


class WordMemo(dict):
    """Results by word.  Cleared at ``limit`` entries; words over 64 characters aren't kept."""

    def __init__(self, find, limit: int):
        super().__init__()
        self.find, self.limit = find, limit

    def __missing__(self, word: str):
        found = self.find(word)
        if len(word) <= 64:
            if len(self) >= self.limit:
                self.clear()
            self[word] = found
        return found


class TextEncoder:
    """Encodes texts to packed token ids, exactly as the tokenizer would encode each whole text
    without adding special tokens; special strings inside a text are recognised.

    ``dtype`` is the smallest unsigned type that holds the vocabulary's ids.  ``memo_size`` bounds
    the words kept, and with them the memory of a worker.
    """

    def __init__(self, tokenizer_file: str, memo_size: int = 1_000_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        described = json.loads(self.tokenizer.to_str())
        split = described["pre_tokenizer"] or {}
        if (split.get("type"), split.get("add_prefix_space"), described["normalizer"]) != ("ByteLevel", False, None):
            raise ValueError(f"{tokenizer_file} isn't a plain byte-level BPE tokenizer")
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.model, self.letters = self.tokenizer.model, byte_letters()
        self.special = {x["content"]: x["id"] for x in described["added_tokens"]}
        self._special_parts = re.compile("(" + "|".join(map(re.escape, self.special)) + ")" if self.special else r"(?!)")
        self.ids = WordMemo(self._encode_word, memo_size)

    def _encode_word(self, word: str) -> bytes:
        if word in self.special:
            return np.array([self.special[word]], self.dtype).tobytes()
        spelled = word.encode().decode("latin-1").translate(self.letters)
        return np.array([t.id for t in self.model.tokenize(spelled)], self.dtype).tobytes()

    def words(self, text: str) -> list[str]:
        """The text's words and special strings, in order; each is encoded by itself."""
        if not self._special_parts.search(text):
            return split_words(text)
        return [w for part in self._special_parts.split(text)
                for w in ([part] if part in self.special else split_words(part))]

    def encode(self, text: str | None) -> bytes:
        """The text's ids, packed as ``dtype``; none for a null or empty text."""
        return b"".join(map(self.ids.__getitem__, self.words(text))) if text else b""


@lru_cache(maxsize=1)
def text_encoder(tokenizer_file: str) -> TextEncoder:
    """The worker's encoder of this file; kept between tasks."""
    return TextEncoder(tokenizer_file)
