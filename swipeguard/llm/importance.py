"""Documents drawn so that their wording resembles a target's: importance weights over hashed word runs.

A run of consecutive words falls into the bucket of its CRC-32. No run is ever spelled
out: the distinct words of a batch form an Aho-Corasick automaton, bounded by their
delimiters, whose hits carry each word's CRC and length. The CRC of a run follows from
those of its words, since appending a word shifts the CRC so far by the word's length.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root
from .ordering import add_running_start
from .text_batches import add_from_text, text_runs

# Texts that share one dictionary, and words whose runs are composed at once.
RUN_BYTES = 1 << 23
STEP_WORDS = 1 << 18


def _delimited() -> np.ndarray:
    """A table that lower-cases A-Z, keeps digits, letters and all bytes of non-ASCII characters, and blanks the rest."""
    table = np.full(256, 0x20, np.uint8)
    for first, last in ((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF)):
        table[first:last + 1] = np.arange(first, last + 1)
    table[0x41:0x5B] = np.arange(0x61, 0x7B)
    return table


@lru_cache(maxsize=256)
def _shift(size: int) -> np.ndarray:
    """What ``size`` more bytes make of a CRC, for each value of its four bytes."""
    zeros = bytes(size)
    none = zlib.crc32(zeros)
    table = np.zeros((4, 1), np.uint32)
    for bit in range(8):
        moved = np.array([[zlib.crc32(zeros, 1 << (8 * byte + bit)) ^ none] for byte in range(4)], np.uint32)
        table = np.concatenate((table, table ^ moved), axis=1)
    return table


class Dictionary:
    """The distinct words of some delimited texts, and the CRC and length that each one carries."""

    def __init__(self, words: list[str]):
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        spelled = [w.encode("latin-1") for w in words]
        for i, word in enumerate(words):
            self.automaton.add_word(f" {word} ", i)
        self.automaton.make_automaton()
        self.crc = np.array([zlib.crc32(w) for w in spelled], np.uint32)
        self.appended = np.array([zlib.crc32(b" " + w) for w in spelled], np.uint32)
        sizes, self.size = np.unique([len(w) + 1 for w in spelled], return_inverse=True)
        self.shifts = np.stack([_shift(int(size)) for size in sizes])

    def scan(self, text: str) -> np.ndarray:
        """The numbers of the text's words, in order; the text starts and ends with a blank."""
        return np.fromiter((word for _, word in self.automaton.iter(text)), np.int32)

    def append(self, crc: np.ndarray, word: np.ndarray) -> np.ndarray:
        """The CRCs of runs after a blank and one more word each."""
        size = self.size[word]
        moved = self.appended[word]
        for byte in range(4):
            moved = moved ^ self.shifts[size, byte, (crc >> np.uint32(8 * byte)) & np.uint32(255)]
        return moved


def _distinct_words(text: str) -> set[str]:
    """The words of a delimited text, which is split a part at a time."""
    words, start = set(), 0
    while start < len(text):
        end = text.find(" ", start + RUN_BYTES)
        end = len(text) if end < 0 else end
        words.update(text[start:end].split(" "))
        start = end
    return words


def _features(texts: pa.Array, longest: int, buckets: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(n, rows, buckets) of all runs of n consecutive words of each text, for n up to ``longest``."""
    table = _delimited()
    for first, data, bounds in text_runs(texts, RUN_BYTES):
        clean = table[data]
        lines = [f" {clean[a:b].tobytes().decode('latin-1')} " for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
        words = set().union(*map(_distinct_words, lines)) - {""}
        if not words:
            continue
        known = Dictionary(sorted(words))
        found = [known.scan(line) for line in lines]
        rows = np.repeat(np.arange(first, first + len(found), dtype=np.int32), [len(f) for f in found])
        found = np.concatenate(found)
        for a in range(0, len(found), STEP_WORDS):
            b = min(a + STEP_WORDS, len(found))
            crc = known.crc[found[a:b]]
            yield 1, rows[a:b], crc % buckets
            for further in range(1, longest):
                last = found[a + further:b + further]
                crc = known.append(crc[:len(last)], last)
                whole = rows[a:a + len(last)] == rows[a + further:b + further]
                yield further + 1, rows[a:a + len(last)][whole], crc[whole] % buckets


def bucket_counts(docs: DataFrame, text: str = "text", longest: int = 3, buckets: int = 10_000) -> np.ndarray:
    """How many word runs of all texts fall into each bucket. Each task adds up its own counts first."""
    def count(source):
        total = np.zeros(buckets, np.int64)
        for batch in source:
            for _, _, found in _features(batch.column(0), longest, buckets):
                total += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counted = docs.select(docs[f"`{text}`"]).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    found = np.zeros(buckets, np.int64)
    for bucket, n in counted.collect():
        found[bucket] = n
    return found


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What a word run in each bucket adds to a document's weight: a thousand times the log ratio of its smoothed shares, rounded down."""
    s_all, t_all, buckets = float(corpus.sum()), float(target.sum()), len(corpus)
    return np.array([math.floor(1000 * math.log((t + 1.0) * (s_all + buckets) / ((s + 1.0) * (t_all + buckets))))
                     for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def add_weights(docs: DataFrame, gains: np.ndarray, text: str = "text", longest: int = 3, keep: list[str] | None = None) -> DataFrame:
    """Add ``n_words``, ``n_features`` and ``weight``, the gains of all the text's word runs. A text without words weighs 0."""
    def compute(texts: pa.Array) -> list:
        words, features, weight = (np.zeros(len(texts), np.int64) for _ in range(3))
        for n, rows, found in _features(texts, longest, len(gains)):
            if len(rows):
                first, last = int(rows[0]), int(rows[-1]) + 1
                counts = np.bincount(rows - first)
                features[first:last] += counts
                words[first:last] += counts if n == 1 else 0
                weight[first:last] += np.bincount(rows - first, gains[found]).astype(np.int64)
        return [words, features, weight]

    return add_from_text(docs, compute, "n_words long, n_features long, weight long", text, keep)


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, seed: int = 42, min_words: int = 20,
             key: str = "doc_id", text: str = "text", longest: int = 3, buckets: int = 10_000) -> DataFrame:
    """Draw ``percent`` of the documents of at least ``min_words`` words, likelier the more their wording resembles the target's.

    Returns every document's key, ``n_features``, ``weight``, ``score`` and ``rank``: 1, 2, 3 and so on for those
    drawn, else null. The score is the weight plus noise that the seed and the key decide, so the highest scores are a
    sample without replacement; ties go to the smaller key. Null texts have no words. Documents without a key have no
    score and are never drawn; rows that repeat a key get the same noise, and each counts.
    """
    gains = bucket_gains(bucket_counts(docs, text, longest, buckets), bucket_counts(target, text, longest, buckets))
    checkpoint_root(docs.sparkSession)
    # Dealing by ranges reads its input twice, so the weights are stored first.
    weighed = add_weights(docs, gains, text, longest, [key]).checkpoint()
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")).cast("binary"), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296)))
    scored = weighed.withColumn("score", F.col("weight") + noise)
    skipped = (F.col("n_words") < min_words) | F.col(key).isNull()
    placed, _ = add_running_start(scored.select(key, "n_features", "weight", "score", skipped.alias("__skipped"), (-F.col("score")).alias("__below")),
                                  ["__skipped", "__below", key])
    eligible = placed.filter("not __skipped").count()
    rank = F.when(~F.col("__skipped") & (F.col("start") < percent * eligible // 100), F.col("start") + 1)
    return placed.select(key, "n_features", "weight", "score", rank.alias("rank"))
