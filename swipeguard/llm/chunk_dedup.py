"""Remove passages that repeat across and within documents, by content-defined chunks.

A gear hash rolls over the last 8 bytes, and a chunk ends where the hash is smaller
than at all places within ``REACH`` bytes. That looks only at nearby bytes, so text
inserted in front of a passage moves its chunks but doesn't change them, and equal
passages give equal digests wherever they lie. Chunks are short and of similar length,
so a passage loses little to the text around it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text_batches import add_from_text, text_runs

REACH = 16
MIN_PASSAGE = 100

_GEAR = np.random.default_rng(17).integers(0, 2**16, 256, dtype=np.uint16)


def chunk_ends(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where the chunks of a run of texts end: at content-defined cuts between characters, and at each text's end."""
    gear = _GEAR[data]
    for step in (1, 2, 4):
        gear[step:] += gear[:-step] << np.uint16(step)
    gear[:-1][(data[1:] & 0xC0) == 0x80] = 0xFFFF  # inside a character
    # The smallest hash of the REACH places from each one on.
    least = gear.copy()
    for step in (1, 2, 4, 8):
        least[:-step] = np.minimum(least[:-step], least[step:])
    at = np.arange(REACH, max(REACH, len(data) - REACH))
    cuts = at[(gear[at] < least[at - REACH]) & (gear[at] < least[at + 1])] + 1
    # Near the ends of a text, the hashes would mix with those of its neighbours.
    row = np.searchsorted(bounds, cuts - 1, "right") - 1
    cuts = cuts[(cuts - bounds[row] >= REACH + 8) & (bounds[row + 1] - cuts >= REACH)]
    return np.union1d(cuts, bounds[1:][np.diff(bounds) > 0])


def _digests(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 128-bit digest of each chunk, as two integers."""
    text, digest, start, found = data.tobytes(), xxhash.xxh3_128_digest, 0, []
    for end in ends.tolist():
        found.append(digest(text[start:end]))
        start = end
    return np.frombuffer(b"".join(found), np.int64).reshape(-1, 2)


def repeated_chunks(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row (key, chunks) for each document that holds chunks of a document with a smaller key."""
    def compute(texts: pa.Array) -> list:
        rows = []
        for _, data, bounds in text_runs(texts):
            ends = chunk_ends(data, bounds)
            digests = _digests(data, ends)
            for a, b in np.searchsorted(ends, np.stack([bounds[:-1], bounds[1:]]), "right").T.tolist():
                rows.append(digests[a:b])
        sizes = np.cumsum([0, *(len(r) for r in rows)])
        flat = np.concatenate([np.zeros((0, 2), np.int64), *rows])
        pairs = pa.StructArray.from_arrays([pa.array(flat[:, 0]), pa.array(flat[:, 1])], ["a", "b"])
        return [pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pairs)]

    source = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).filter("key is not null")
    chunks = add_from_text(source, compute, "chunks array<struct<a:long,b:long>>").select("key", F.explode("chunks").alias("c")).select("key", "c.*")
    owners = chunks.groupBy("a", "b").agg(F.min("key").alias("owner"), F.max("key").alias("last")).filter("owner < last").drop("last")
    return (chunks.join(owners, ["a", "b"]).filter("key > owner").groupBy("key").agg(F.collect_set("a").alias("chunks"))
            .withColumnRenamed("key", key))


def _removed_spans(data: np.ndarray, foreign: np.ndarray, min_passage: int) -> list[tuple[int, int]]:
    """Byte spans of at least ``min_passage`` bytes whose chunks are foreign or came earlier in the text."""
    ends = chunk_ends(data, np.array([0, len(data)]))
    if not len(ends):
        return []
    digests = _digests(data, ends)[:, 0]
    _, first = np.unique(digests, return_index=True)
    repeated = np.ones(len(ends), bool)
    repeated[first] = False
    repeated |= np.isin(digests, foreign)
    edges = np.flatnonzero(np.diff(repeated, prepend=False, append=False))
    starts = np.concatenate(([0], ends))
    return [(int(starts[a]), int(starts[b])) for a, b in edges.reshape(-1, 2) if starts[b] - starts[a] >= min_passage]


def drop_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", min_passage: int = MIN_PASSAGE) -> DataFrame:
    """Cut repeated passages out of the texts and add their byte spans as ``removed``.

    The document with the smallest key keeps a passage, once. Neighbouring repeated
    chunks count together; less than ``min_passage`` bytes of them stay, so that
    common phrases survive. Rows without a key lose only what they repeat
    themselves. Rows that share a key count as one document. Null texts stay null.
    """
    lists = repeated_chunks(docs, key, text).withColumnRenamed("chunks", "__chunks").withColumnRenamed(key, "__key")
    joined = docs.join(lists, F.col(key).cast("long") == F.col("__key"), "left")
    packed = joined.withColumn("__pack", F.struct(F.col(text).alias("text"), F.col("__chunks").alias("chunks")))

    def compute(rows: pa.Array) -> list:
        texts, chunks, kept, removed = rows.field("text"), rows.field("chunks"), [], []
        for value, foreign in zip(texts, chunks, strict=True):
            value = value.as_py()
            data = np.frombuffer((value or "").encode(), np.uint8)
            spans = _removed_spans(data, foreign.values.to_numpy() if foreign.is_valid else np.zeros(0, np.int64), min_passage)
            removed.append([{"start": a, "end": b} for a, b in spans])
            if spans:
                keep = np.ones(len(data), bool)
                for a, b in spans:
                    keep[a:b] = False
                value = data[keep].tobytes().decode()
            kept.append(value)
        return [pa.array(kept, pa.string()), pa.array(removed, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))]

    columns = [c for c in docs.columns if c != "removed"]
    return add_from_text(packed, compute, f"`{text}` string, removed array<struct<start:int,end:int>>", "__pack", columns).select(*columns, "removed")
