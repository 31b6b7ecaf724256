"""Byte-pair encoding and decoding by dynamic programming over prefixes.

The encoding of every prefix of a word ends in exactly one token: the only vocabulary entry that is
a suffix of the prefix and that byte-pair merging would leave standing next to the last token of
what lies before it.  One pass of a suffix automaton lists the vocabulary entries ending at each
position, a pair test picks the right one, and following the tokens back from the end of the word
gives its ids.  No merge loop runs over the word.

The vocabulary, merges, normalisation and word pattern come from a ``tokenizers`` JSON file whose
model is BPE with an end-of-word suffix.
"""

from __future__ import annotations

import functools
import json
import re
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Words whose ids one Python worker remembers; the memory is emptied when full.
REMEMBERED_WORDS = 200_000
#: Longer words are encoded each time they occur.
LONGEST_REMEMBERED = 64

_WORD_END = "\x00"  # stands for the end-of-word suffix; byte-level text never holds it


class PrefixEncoder:
    """Encodes texts to ids and decodes ids to text as the tokenizer file defines it."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        library = Tokenizer.from_str(json.dumps(spec))
        self._normalize = library.normalizer.normalize_str
        self._words = library.pre_tokenizer.pre_tokenize_str
        self._word_pattern = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        model = spec["model"]
        suffix, vocab = model["end_of_word_suffix"], model["vocab"]
        self._special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special_pattern = re.compile("(" + "|".join(map(re.escape, self._special)) + ")")
        self.tokens = [""] * (1 + max(chain(vocab.values(), self._special.values())))
        for token, i in chain(vocab.items(), self._special.items()):
            self.tokens[i] = token
        # Per token: the order of the merge that makes it (-1: none does) and the two tokens merged.
        self._made, self._parts, self._merge = [-1] * len(self.tokens), [None] * len(self.tokens), {}
        for order, (left, right) in enumerate(model["merges"]):
            pair = vocab[left], vocab[right]
            whole = vocab[left + right]
            self._merge[pair] = order
            self._made[whole], self._parts[whole] = order, pair
        self._suffixes = ahocorasick.Automaton()
        for token, i in vocab.items():
            if self._stands(i):
                symbols = token.removesuffix(suffix) + _WORD_END if token.endswith(suffix) else token
                self._suffixes.add_word(symbols, (i, len(symbols)))
        self._suffixes.make_automaton()
        self._pairs: dict[tuple[int, int], bool] = {}
        self._word_ids: dict[str, bytes] = {}
        self._known: dict[bytes, bytes] = {}

    def _stands(self, token: int) -> bool:
        """Whether merging the token's own letters gives the token."""
        if self._parts[token] is None:
            return True
        left, right = self._parts[token]
        return self._stands(left) and self._stands(right) and self._compatible(left, right, self._made[token])

    def _compatible(self, left: int, right: int, before: float = float("inf")) -> bool:
        """Whether merging the letters of both tokens gives just these two, up to merge ``before``.

        Takes the merges back, latest first, and looks at the tokens that then touch at the seam:
        had they a merge earlier than the one taken back, it would have joined them.  Equal merges
        happen from left to right.
        """
        while True:
            if self._merge.get((left, right), before) < before:
                return False
            if self._made[right] >= self._made[left]:
                if self._parts[right] is None:
                    return True
                before = self._made[right] + 1
                right = self._parts[right][0]
            else:
                before = self._made[left]
                left = self._parts[left][1]

    def encode_word(self, word: str) -> list[int]:
        """Ids of one word given in byte-level letters."""
        size = len(word) + 1
        last: list = [None] * (size + 1)
        pairs = self._pairs
        for end, (token, length) in self._suffixes.iter(word + _WORD_END):
            if last[end + 1] is not None:
                continue
            start = end + 1 - length
            if start:
                before = last[start]
                if before is None:
                    continue
                pair = before[0], token
                fits = pairs.get(pair)
                if fits is None:
                    fits = pairs[pair] = self._compatible(*pair)
                if not fits:
                    continue
            last[end + 1] = token, start
        ids = []
        while size:
            token, size = last[size]
            ids.append(token)
        return ids[::-1]

    def _encode_part(self, part: str) -> bytes:
        """Packed ids of text without white space or special tokens."""
        if part.isascii() and part.isprintable():  # normalisation is lower case, byte letters are the text's own
            words = self._word_pattern.findall(part.lower())
        else:
            words = [word for word, _ in self._words(self._normalize(part))]
        packed = []
        for word in words:
            ids = self._word_ids.get(word)
            if ids is None:
                ids = np.array(self.encode_word(word), "<u4").tobytes()
                if len(word) <= LONGEST_REMEMBERED:
                    self._word_ids[word] = ids
            packed.append(ids)
        return b"".join(packed)

    def _encode_chunk(self, chunk: bytes) -> bytes:
        """Packed ids of text without ASCII white space: it never shares a word with its neighbours."""
        text = chunk.decode()
        if self._special_pattern.search(text):
            return b"".join(
                np.array([self._special[part]], "<u4").tobytes() if part in self._special else self._encode_part(part)
                for part in self._special_pattern.split(text)
            )
        ids = self._encode_part(text)
        if len(chunk) <= LONGEST_REMEMBERED:
            if len(self._known) >= REMEMBERED_WORDS:
                for memory in (self._known, self._word_ids, self._pairs):
                    memory.clear()
            self._known[chunk] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        known, encode = self._known.get, self._encode_chunk
        return b"".join([known(chunk) or encode(chunk) for chunk in text.encode().split()])

    def decode(self, ids: bytes) -> str:
        """The tokens of packed ids, special ones too, joined by blanks (the file has no decoder)."""
        tokens = self.tokens
        return " ".join([tokens[i] for i in np.frombuffer(ids, "<u4").tolist()])


@functools.cache
def encoder(path: str) -> PrefixEncoder:
    """The encoder of a file, built once in each Python process."""
    return PrefixEncoder(path)


def encode(text: Column, tokenizer_path: str) -> Column:
    """Ids of each text, packed as little-endian unsigned 32-bit integers; a null has none."""

    @F.arrow_udf("binary")
    def ids(texts: pa.Array) -> pa.Array:
        tokenizer = encoder(tokenizer_path)
        return pa.array([tokenizer.encode(t.as_py() or "") for t in texts], pa.binary())

    return ids(text)


def decode(ids: Column, tokenizer_path: str) -> Column:
    """The text of packed ids; a null gives an empty text."""

    @F.arrow_udf("string")
    def texts(packed: pa.Array) -> pa.Array:
        tokenizer = encoder(tokenizer_path)
        return pa.array([tokenizer.decode(p.as_py() or b"") for p in packed], pa.string())

    return texts(ids)


def encode_and_decode(text: Column, tokenizer_path: str) -> Column:
    """``ids`` as from :func:`encode` and ``text`` as :func:`decode` gives it for them, in one pass.

    One Python worker does both, where two columns would need two workers with a vocabulary each.
    """

    @F.arrow_udf("struct<ids: binary, text: string>")
    def coded(texts: pa.Array) -> pa.Array:
        tokenizer = encoder(tokenizer_path)
        ids = [tokenizer.encode(t.as_py() or "") for t in texts]
        decoded = pa.array((tokenizer.decode(i) for i in ids), pa.string(), size=len(ids))
        return pa.StructArray.from_arrays([pa.array(ids, pa.binary()), decoded], ["ids", "text"])

    return coded(text)
