"""Byte-level BPE token ids from a local rank file, and the bytes that ids stand for."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from .text_batches import add_from_text

# The split pattern that the byte-level rank files were made with.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# A space between two letters or digits always starts a new match of the split pattern.
SAFE_CUT = re.compile(r"(?<=[^\W_]) (?=[^\W_])")

PIECE_CHARS = 1 << 16

# White space of this length would overflow the stack of the regular expression, which backs off from it a character at a time.
LONG_BLANK = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}" % PIECE_CHARS)


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a rank file: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


@lru_cache(maxsize=2)
def encoding(path: str) -> tiktoken.Encoding:
    """The encoding of a rank file, read once in each process."""
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})


def safe_pieces(text: str, piece_chars: int = PIECE_CHARS) -> Iterator[str]:
    """Cut a long text where no match of the split pattern can span the cut, so the pieces' ids join to the text's."""
    start = 0
    while len(text) - start > piece_chars and (cut := SAFE_CUT.search(text, start + piece_chars)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def encode(ranks: tiktoken.Encoding, text: str) -> list[int]:
    """The text's ids without special tokens, whatever its length.

    Very long white space is one match of the split pattern by itself, but for its last
    character if text follows: that one starts the next match.
    """
    if len(text) <= PIECE_CHARS:
        return ranks.encode_ordinary(text)
    ids, start = [], 0
    for blank in LONG_BLANK.finditer(text):
        ids += [i for piece in safe_pieces(text[start:blank.start()]) for i in ranks.encode_ordinary(piece)]
        start = blank.end() - (blank.end() < len(text))
        ids += ranks._encode_single_piece(text[blank.start():start])
    return ids + [i for piece in safe_pieces(text[start:]) for i in ranks.encode_ordinary(piece)]


def add_token_ids(docs: DataFrame, rank_file: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``token_ids``, the text's ids without special tokens; null and empty texts have none.

    Every executor reads ``rank_file``, so it must exist on each machine. Strings that
    look like special tokens are ordinary text. Each task holds one piece at a time
    beside its batch.
    """
    def compute(texts: pa.Array) -> list:
        ranks = encoding(rank_file)
        return [_lists([pa.array(encode(ranks, value.as_py() or ""), pa.int32()) for value in texts])]

    return add_from_text(docs, compute, "token_ids array<int>", text, keep)


def _lists(rows: list[pa.Array]) -> pa.ListArray:
    offsets = [0]
    for row in rows:
        offsets.append(offsets[-1] + len(row))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.concat_arrays([pa.array([], pa.int32()), *rows]))


def add_decoded_bytes(docs: DataFrame, rank_file: str, token_ids: str = "token_ids", keep: list[str] | None = None) -> DataFrame:
    """Add ``decoded``, the raw bytes that the ids stand for; they need not be valid text. No ids, or null, give no bytes."""
    def compute(ids: pa.Array) -> list:
        decode = encoding(rank_file).decode_bytes
        return [pa.array([decode(row.values.to_pylist()) if row.is_valid else b"" for row in ids], pa.binary())]

    return add_from_text(docs, compute, "decoded binary", token_ids, keep)
