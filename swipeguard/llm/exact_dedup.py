"""Groups of equal texts, found by polynomial fingerprints and proved by comparing the texts.

A text is cut into chunks that are hashed side by side. The hash of a text follows
from those of its chunks: each is shifted by the bytes after it and all are added, so
a huge document needs no more memory than its chunks. Equal fingerprints only suggest
equal texts. The texts of such documents are therefore compared chunk by chunk, and
where any differ, the whole texts decide.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root
from .text_batches import add_from_text, lowered_bytes, text_runs

CHUNK_BYTES = 1 << 14
# Bytes whose weights and products are held at once.
STEP_BYTES = 1 << 18

MODULUS = (1 << 31) - 1
# One polynomial for each base; together they give 62 bits.
BASES = (1_000_003, 1_664_525)


def _chunk_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """The polynomial hash of each chunk; chunks follow one another without gaps."""
    powers = np.ones(CHUNK_BYTES, np.int64)
    for i in range(CHUNK_BYTES.bit_length() - 1):
        powers[1 << i:2 << i] = powers[:1 << i] * pow(base, 1 << i, MODULUS) % MODULUS
    found = []
    first = 0
    while first < len(starts):
        last = max(int(np.searchsorted(ends, starts[first] + STEP_BYTES, "right")), first + 1)
        at = np.arange(starts[first], ends[last - 1])
        after = np.repeat(ends[first:last], ends[first:last] - starts[first:last]) - 1 - at
        found.append(np.add.reduceat(data[at] * powers[after], starts[first:last] - starts[first]) % MODULUS)
        first = last
    return np.concatenate([np.zeros(0, np.int64), *found])


def fingerprints(data: np.ndarray, bounds: np.ndarray, bases: tuple[int, int] = BASES) -> np.ndarray:
    """The fingerprint of each text ``data[bounds[i]:bounds[i + 1]]``, put together from those of its chunks."""
    sizes = np.diff(bounds)
    counts = -(-sizes // CHUNK_BYTES)
    rows = np.repeat(np.arange(len(sizes)), counts)
    number = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = bounds[rows] + number * CHUNK_BYTES
    ends = np.minimum(starts + CHUNK_BYTES, bounds[rows + 1])
    found = np.zeros(len(sizes), np.int64)
    for base in bases:
        hashes = _chunk_hashes(data, starts, ends, base)
        following = bounds[rows + 1] - ends
        for i in np.flatnonzero(following).tolist():
            hashes[i] = int(hashes[i]) * pow(base, int(following[i]), MODULUS) % MODULUS
        whole = np.zeros(len(sizes), np.int64)
        filled = np.flatnonzero(counts)
        if len(filled):
            whole[filled] = np.add.reduceat(hashes, (np.cumsum(counts) - counts)[filled]) % MODULUS
        found = (found << 31) | whole
    return found


def _add_fingerprints(docs: DataFrame, text: str, keep: list[str], bases: tuple[int, int], digest: bool) -> DataFrame:
    """Add the normalised text's size and fingerprint, with its SHA-256 (``digest``) or the text itself."""
    def compute(texts: pa.Array) -> list:
        sizes, prints, last = [], [], []
        for _, data, bounds in text_runs(texts):
            data = lowered_bytes()[data]
            sizes.append(np.diff(bounds))
            prints.append(fingerprints(data, bounds, bases))
            each = (data[a:b].tobytes() for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True))
            last += [hashlib.sha256(t).hexdigest() for t in each] if digest else each
        none = np.zeros(0, np.int64)
        return [np.concatenate([none, *sizes]), np.concatenate([none, *prints]), last]

    return add_from_text(docs, compute, f"n_bytes long, fingerprint long, {'text_sha256 string' if digest else 'normalised binary'}", text, keep)


def _differing(docs: DataFrame, repeated: DataFrame, text: str, bases: tuple[int, int]) -> DataFrame:
    """Those of the repeated (n_bytes, fingerprint) whose texts are not all equal.

    Each task hands on one smallest and one largest text for every chunk, so a group
    of very many copies stays small. If those two agree, all agree.
    """
    same = ["n_bytes", "fingerprint"]
    texts = _add_fingerprints(docs, text, [], bases, digest=False).join(repeated, same, "left_semi")
    starts = F.sequence(F.lit(0).cast("long"), F.greatest(F.col("n_bytes") - 1, F.lit(0)), F.lit(CHUNK_BYTES).cast("long"))
    chunks = texts.select(*same, "normalised", F.explode(starts).alias("start")).select(
        F.struct(*same, "start").alias("place"), F.substring("normalised", F.col("start").cast("int") + 1, F.lit(CHUNK_BYTES)).alias("chunk"))
    ends = chunks.groupBy("place").agg(F.min("chunk").alias("least"), F.max("chunk").alias("most"))
    return ends.filter("least <> most").select("place.n_bytes", "place.fingerprint").distinct()


def equal_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", bases: tuple[int, int] = BASES) -> DataFrame:
    """Say for every row which row of its group of equal texts stays: the one with the largest key.

    Texts are equal if they are identical after lower-casing A-Z; null counts as empty.
    Returns one row for each row of ``docs``: the key, ``keep_id`` (key of the row that
    stays), ``group_size``, ``kept`` and ``text_sha256`` (of the lower-cased text). If
    several rows of a group share the largest key, exactly one stays. Rows without a key
    stay only if no row of their group has one.
    """
    checkpoint_root(docs.sparkSession)
    same = ["n_bytes", "fingerprint"]
    rows = (_add_fingerprints(docs, text, [key], bases, digest=True)
            .withColumn("__row", F.monotonically_increasing_id()).checkpoint())
    differing = _differing(docs, rows.groupBy(*same).count().filter("count > 1").select(*same), text, bases).checkpoint()
    rows = rows.withColumn("__text", F.lit(""))
    if not differing.isEmpty():
        # Different texts share a fingerprint: there, the digest of the whole text tells them apart.
        mixed = differing.withColumn("__mixed", F.lit(True))
        rows = rows.join(mixed, same, "left").withColumn("__text", F.when(F.col("__mixed"), F.col("text_sha256")).otherwise("")).drop("__mixed")
    group = [*same, "__text"]
    stays = rows.groupBy(*group).agg(F.max(F.struct(F.col(key).alias("key"), "__row")).alias("__last"), F.count("*").alias("group_size"))
    return rows.join(stays, group).select(
        key, F.col("__last.key").alias("keep_id"), "group_size", (F.col("__row") == F.col("__last.__row")).alias("kept"), "text_sha256")
