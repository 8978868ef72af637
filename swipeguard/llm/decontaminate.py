"""Find and remove passages of benchmark texts in training documents.

Each batch of documents is a shard with its own FM-index over words. Only stretches
of benchmark words that are long enough to hold a phrase enter the index, so it
stays small. All phrases are searched backwards at once; occurrences are located
through sampled suffix positions and merged into spans.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .fm_index import FMIndex
from .text_batches import add_from_text, lowered_bytes, text_runs, word_bounds

BLOCK_BYTES = 16 << 20

_CODES = np.random.default_rng(11).integers(0, 2**64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15


def _word_table() -> np.ndarray:
    """True for the bytes of words: digits, letters and everything beyond ASCII."""
    table = np.zeros(256, bool)
    table[0x30:0x3A] = table[0x41:0x5B] = table[0x61:0x7B] = table[0x80:] = True
    return table


def _words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A 64-bit code, the row, the start and the end of each word of a run; A-Z counts as a-z."""
    starts, ends, rows = word_bounds(_word_table()[data], bounds)
    code = np.zeros(len(starts), np.uint64)
    letters = _CODES[lowered_bytes()][data]
    open_, place = np.arange(len(starts)), starts
    while len(open_):  # one step for each letter of the longest word
        if len(open_) < 64:
            for i in open_.tolist():
                h = int(code[i])
                for letter in letters[starts[i] + (place[0] - starts[open_[0]]):ends[i]].tolist():
                    h = (h * _BASE + letter) % 2**64
                code[i] = h
            break
        code[open_] = code[open_] * np.uint64(_BASE) + letters[place]
        place = place + 1
        more = place < ends[open_]
        open_, place = open_[more], place[more]
    return code, rows, starts, ends


class Phrases:
    """The phrases of a block of benchmark items: windows of ``width`` words, or a shorter item whole."""

    def __init__(self, items: list[tuple[str | None, str | None]], width: int):
        texts = pa.array([text for _, text in items], pa.string())
        windows, owners = [], []
        for first, data, bounds in text_runs(texts):
            code, rows, _, _ = _words(data, bounds)
            for row in range(len(bounds) - 1):
                own = code[np.searchsorted(rows, row):np.searchsorted(rows, row, "right")]
                for i in range(max(1, len(own) - width + 1) if len(own) else 0):
                    windows.append(own[i:i + width])
                    owners.append(items[first + row][0])
        self.vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *windows]))
        self.lengths = np.array([len(w) for w in windows], np.int64)
        self.symbols = np.zeros((len(windows), width), np.int64)
        for i, window in enumerate(windows):
            self.symbols[i, :len(window)] = np.searchsorted(self.vocabulary, window) + 1
        self.owners = owners

    def find(self, texts: pa.Array) -> tuple[np.ndarray, dict[int, np.ndarray], dict[int, set]]:
        """Words of each text; by row of the texts with phrases: which words lie in one, and whose phrases they are."""
        n_words = np.zeros(len(texts), np.int64)
        shard = [(np.zeros(0, np.int64),) * 3]
        shortest = self.lengths.min(initial=1 << 40)
        for first, data, bounds in text_runs(texts):
            code, rows, _, _ = _words(data, bounds)
            counts = np.bincount(rows, minlength=len(bounds) - 1)
            n_words[first:first + len(counts)] = counts
            if not len(self.vocabulary) or not len(code):
                continue
            symbol = np.searchsorted(self.vocabulary, code)
            known = self.vocabulary[np.minimum(symbol, len(self.vocabulary) - 1)] == code
            change = np.flatnonzero(np.concatenate(([True], (known[1:] != known[:-1]) | (rows[1:] != rows[:-1]))))
            length = np.diff(np.append(change, len(code)))
            keep = np.flatnonzero(known[change] & (length >= shortest))
            ends = np.cumsum(length[keep] + 1)
            at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(change[keep] - (ends - length[keep] - 1), length[keep] + 1)
            values = symbol[np.minimum(at, len(code) - 1)] + 1
            values[ends - 1] = 0
            at = np.minimum(at, len(code) - 1)
            shard.append((values, rows[at] + first, at - (np.cumsum(counts) - counts)[rows[at]]))
        values, row, word = (np.concatenate(x) for x in zip(*shard))
        if not len(values):
            return n_words, {}, {}
        index = FMIndex(values)
        low, high = index.search(self.symbols, self.lengths)
        times = high - low
        phrase = np.repeat(np.arange(len(times)), times)
        start = index.locate(np.arange(len(phrase)) - np.repeat(np.cumsum(times) - times, times) + low[phrase])
        covered = np.zeros(len(values) + 1, np.int64)
        np.add.at(covered, start, 1)
        np.add.at(covered, start + self.lengths[phrase], -1)
        hit = np.flatnonzero(np.cumsum(covered[:-1]) > 0)
        cuts = np.flatnonzero(np.diff(row[hit])) + 1
        words = {int(row[part[0]]): np.unique(word[part]) for part in np.split(hit, cuts) if len(part)}
        items: dict[int, set] = {}
        for r, p in np.unique(np.stack([row[start], phrase], axis=1), axis=0).tolist():
            items.setdefault(r, set()).add(self.owners[p])
        return n_words, words, items


def phrase_blocks(benchmark: DataFrame, width: int, item: str = "item_id", text: str = "text",
                  block_bytes: int = BLOCK_BYTES) -> Iterator[Phrases]:
    """The benchmark's phrases in blocks of about ``block_bytes`` of text, which the driver builds one at a time."""
    block, size = [], 0
    for row in benchmark.select(F.col(item).cast("string"), text).toLocalIterator():
        block.append(tuple(row))
        size += len(row[1] or "")
        if size >= block_bytes:
            yield Phrases(block, width)
            block, size = [], 0
    yield Phrases(block, width)


def add_leaks(docs: DataFrame, benchmark: DataFrame, width: int = 10, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``n_words``, ``leaked_words`` and ``leaked_items``.

    ``leaked_words`` holds the places, from 0, of the words inside any benchmark
    phrase; ``leaked_items`` the ids, as strings, of items with such a phrase (an item
    without an id is searched for, but not listed). Null texts have no words; an empty
    benchmark finds nothing. Each block of the benchmark is one more pass over the
    documents within the same tasks.
    """
    spark = docs.sparkSession
    keep = [c for c in (keep or docs.columns) if c not in ("n_words", "leaked_words", "leaked_items")]
    frame = docs.select(*keep, docs[text].alias("__searched"))
    for number, block in enumerate(phrase_blocks(benchmark, width)):
        shared = spark.sparkContext.broadcast(block)

        def compute(texts: pa.Array, shared=shared) -> list:
            n_words, words, items = shared.value.find(texts)
            return [pa.array(n_words), pa.array([words.get(i, []) for i in range(len(texts))], pa.list_(pa.int32())),
                    pa.array([sorted(x for x in items.get(i, ()) if x is not None) for i in range(len(texts))], pa.list_(pa.string()))]

        frame = add_from_text(frame, compute, f"n_words long, words_{number} array<int>, items_{number} array<string>", "__searched")
    joined = lambda kind: F.array_sort(F.array_distinct(F.flatten(F.array(*(f"{kind}_{i}" for i in range(number + 1))))))
    return frame.select(*keep, "n_words", joined("words").alias("leaked_words"), joined("items").alias("leaked_items"))


def remove_leaks(docs: DataFrame, benchmark: DataFrame, width: int = 10, text: str = "text") -> DataFrame:
    """Cut benchmark passages out of the texts, from the first to the last word of each merged span; other texts stay as they are.

    All blocks of the benchmark are searched in the unchanged text before anything is cut.
    """
    blocks = [docs.sparkSession.sparkContext.broadcast(block) for block in phrase_blocks(benchmark, width)]

    def compute(texts: pa.Array) -> list:
        words: dict[int, np.ndarray] = {}
        for block in blocks:
            for row, places in block.value.find(texts)[1].items():
                words[row] = np.union1d(words[row], places) if row in words else places
        hit = np.zeros(len(texts), bool)
        hit[list(words)] = True
        cleaned = [cut_words(texts[row].as_py(), words[row]) for row in sorted(words)]
        return [pc.replace_with_mask(texts, pa.array(hit), pa.array(cleaned, texts.type))]

    return add_from_text(docs, compute, f"`{text}` string", text).select(*docs.columns)


def cut_words(text: str, places: np.ndarray) -> str:
    """The text without the spans of consecutive words at these places."""
    data = np.frombuffer(text.encode(), np.uint8)
    starts, ends, _ = word_bounds(_word_table()[data], np.array([0, len(data)]))
    kept, at = [], 0
    for span in np.split(places, np.flatnonzero(np.diff(places) > 1) + 1):
        kept.append(data[at:starts[span[0]]])
        at = ends[span[-1]]
    return np.concatenate([*kept, data[at:]]).tobytes().decode()
