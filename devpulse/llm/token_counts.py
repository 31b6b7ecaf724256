"""Exact token counts of texts of any length.

A huge text is encoded in overlapping chunks, so memory stays bounded.  Two neighbouring chunks are
spliced at a position in their overlap where both have a token boundary and where a visible
character meets white space: there the tokenizer's word pattern always starts a new word, whatever
stands further left or right, so tokens up to it from the first chunk and from it on in the second
are those of the whole text.  Where the overlap holds no such position it is widened.
"""

from __future__ import annotations

import functools
import json
import re

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

#: The word pattern of byte-level BPE files that use the library's built-in one.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

CHUNK = 200_000
OVERLAP = 400

# ASCII white space after a character that no definition counts as white space.
_NEW_WORD = re.compile(r"(?<=[^\s\x1c-\x1f])[ \t\n\r]")


def byte_letters() -> dict[str, int]:
    """The byte each letter of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves, all other bytes for the letters from U+0100.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


@functools.cache
def encoding(path: str) -> tiktoken.Encoding:
    """The encoding of a byte-level BPE file in the ``tokenizers`` JSON format.

    Ids follow the order of merges in such files, so they serve as merge ranks.
    """
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    letters = byte_letters()
    ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items()}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    return tiktoken.Encoding(path, pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=special)


def _token_ends(text: str, coder: tiktoken.Encoding) -> np.ndarray:
    """The byte offset in ``text`` at which each of its tokens ends."""
    tokens = coder.decode_tokens_bytes(coder.encode(text, allowed_special="all"))
    return np.cumsum([len(t) for t in tokens])


def _common_boundary(left, left_ends, right, right_ends) -> tuple[int, int, int] | None:
    """Where ``right``, which starts within ``left``, can take over.

    Returns the position in ``right``, the tokens of ``left`` before it and those of ``right``.
    """
    shift = len(left[: len(left) - right.overlap].encode())
    for found in _NEW_WORD.finditer(right.text, 0, right.overlap - 1):
        at = len(right.text[: found.start()].encode())
        i, j = np.searchsorted(left_ends, shift + at), np.searchsorted(right_ends, at)
        if i < len(left_ends) and left_ends[i] == shift + at and right_ends[j] == at:
            return found.start(), int(i) + 1, int(j) + 1
    return None


class _Chunk:
    """A piece of a text whose first ``overlap`` characters the piece before it holds too."""

    def __init__(self, text: str, overlap: int):
        self.text, self.overlap = text, overlap


def count_tokens(text: str, coder: tiktoken.Encoding, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """Number of tokens of the whole text, encoding about ``chunk`` characters at a time.

    White space longer than a chunk has no seam inside.  The word pattern takes it as one word, but for
    the last character if more of the text follows, so it is encoded as such.
    """
    count = start = 0
    for space in re.finditer(r"[^\S\x1c-\x1f]{%d,}" % max(2, chunk), text):
        follows = space.end() < len(text) and not text.startswith(tuple(coder.special_tokens_set), space.end())
        end = space.end() - follows
        count += _count_spliced(text[start : space.start()], coder, chunk, overlap)
        count += len(coder._encode_single_piece(text[space.start() : end]))
        start = end
    return count + _count_spliced(text[start:], coder, chunk, overlap)


def _count_spliced(text: str, coder: tiktoken.Encoding, chunk: int, overlap: int) -> int:
    """Number of tokens of a text, spliced from overlapping chunks."""
    if len(text) <= chunk + overlap:
        return len(coder.encode(text, allowed_special="all"))
    count = skipped = start = 0
    end = chunk
    ends = _token_ends(text[:end], coder)
    while end < len(text):
        wide = overlap
        while True:
            if wide >= end - start:  # one word fills the chunk: no seam can lie inside it
                end = min(len(text), end + chunk)
                ends = _token_ends(text[start:end], coder)
                wide = overlap
                if end == len(text):
                    return count + len(ends) - skipped
                continue
            following = _Chunk(text[end - wide : end + chunk], wide)
            following_ends = _token_ends(following.text, coder)
            seam = _common_boundary(text[start:end], ends, following, following_ends)
            if seam and seam[1] >= skipped:
                break
            wide *= 4
        count += seam[1] - skipped
        skipped = seam[2]
        start, end = end - wide, min(len(text), end + chunk)
        ends = following_ends
    return count + len(ends) - skipped


def token_count(text: Column, tokenizer_path: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> Column:
    """Tokens of each text without added special tokens; 0 for null and empty texts."""

    @F.arrow_udf("long")
    def counts(texts: pa.Array) -> pa.Array:
        coder = encoding(tokenizer_path)
        return pa.array([count_tokens(t.as_py() or "", coder, chunk, overlap) for t in texts], pa.int64())

    return counts(text)
