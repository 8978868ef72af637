"""Remove every byte inside a long string that also starts anywhere else in the corpus.

One index over the whole corpus would need one machine, so texts are first cut at
anchors: of all 16-byte strings inside a window, the one with the smallest hash. Equal
windows choose equal anchors, wherever they lie. Consecutive windows with the same
anchor form a segment, and only segments of one anchor can share a window.

Equal segments collapse to one with a count, and all that may repeat go to shards by
anchor. Each shard builds a run-length compressed index and streams its matching
statistics to mark long matches. A segment with copies enters its shard twice, so the
index finds these too. Where an anchor has more different segments than a shard holds,
they are cut and dealt anew by longer stretches that equal windows share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import scratch_path
from .run_length_index import repeated_starts
from .text_batches import add_from_text, text_runs

GRAM = 16
# A shard of this size stays in the processor's cache.
SHARD_BYTES = 1 << 18
# Groups of more different pieces than this are dealt to several shards, by longer common stretches.
GROUP_PIECES = 1500

_CODES = np.random.default_rng(23).integers(0, 2**64, 256, dtype=np.uint64)


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the 16 bytes from each position on."""
    found, base = _CODES[data], np.array([0x9E3779B97F4A7C15], np.uint64)
    for step in (1, 2, 4, 8):
        found = found[:-step] * base + found[step:]
        base = base * base
    found ^= found >> np.uint64(31)
    found *= np.uint64(0xD6E8FEB86659FD93)
    found ^= found >> np.uint64(32)
    return found


def segments(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Anchor hash, digest, row, start in the text and number of windows of each segment of a run of texts."""
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 5
    hashes = _gram_hashes(data)
    # The upper half of the hash decides, then the place: the first of equal ones wins in every text alike.
    least = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    span, step = length - GRAM + 1, 1
    while 2 * step <= span:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    if span > step:
        least = np.minimum(least[:step - span], least[span - step:])
    windows = np.maximum(np.diff(bounds) - length + 1, 0)
    firsts = np.cumsum(windows) - windows
    starts = np.arange(windows.sum()) + np.repeat(bounds[:-1] - firsts, windows)
    if not len(starts):
        return (np.zeros(0, np.int64),) * 5
    anchors = (least[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    cuts = np.flatnonzero(np.concatenate(([True], anchors[1:] != anchors[:-1])) | np.isin(np.arange(len(starts)), firsts[windows > 0]))
    counts = np.diff(np.append(cuts, len(starts)))
    start, text, digest = starts[cuts], data.tobytes(), xxhash.xxh3_64_intdigest
    digests = np.fromiter((digest(text[a:b]) for a, b in zip(start.tolist(), (start + counts + length - 1).tolist(), strict=True)), np.uint64, len(cuts))
    row = np.searchsorted(bounds, start, "right") - 1
    return hashes[anchors[cuts]].view(np.int64), digests.view(np.int64), row, start - bounds[row], counts


def _all_segments(texts: DataFrame, length: int) -> DataFrame:
    """One row (anchor, digest, doc, start, windows) for each segment of ``texts`` (doc, text)."""
    def read(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            docs = batch.column("doc").to_numpy()
            for first, data, bounds in text_runs(batch.column("text")):
                anchor, digest, row, start, windows = segments(data, bounds, length)
                if len(anchor):
                    yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(digest), pa.array(docs[row + first]),
                                                      pa.array(start.astype(np.int32)), pa.array(windows.astype(np.int32))],
                                                     ["anchor", "digest", "doc", "start", "windows"])

    return texts.mapInArrow(read, "anchor long, digest long, doc long, start int, windows int")


def _cut_out(texts: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """The bytes of the wanted segments (anchor, digest, copies, doc, start, windows), as pieces (group, kind, copies, piece)."""
    lists = wanted.groupBy("doc").agg(F.collect_list(F.struct("anchor", "digest", "copies", "start", "windows")).alias("pieces"))

    def read(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            for text, own in zip(batch.column("text"), batch.column("pieces"), strict=True):
                data, own = text.as_py().encode(), own.values
                for first in range(0, len(own), 10_000):
                    anchor, digest, copies, start, windows = own[first:first + 10_000].flatten()
                    ends = start.to_numpy() + windows.to_numpy() + length - 1
                    cut = [data[a:b] for a, b in zip(start.to_pylist(), ends.tolist(), strict=True)]
                    yield pa.RecordBatch.from_arrays([anchor, digest, copies, pa.array(cut, pa.binary())], ["group", "kind", "copies", "piece"])

    # The key isn't needed, but with it Spark shuffles the texts once for this join and the last one.
    return texts.join(lists, "doc").select("key", "text", "doc", "pieces").mapInArrow(read, "group long, kind long, copies long, piece binary")


def _indexed_matches(pieces: DataFrame, length: int) -> DataFrame:
    """Where windows of the pieces repeat within their shard: rows (group, kind, from, to) of covered bytes, from a piece's start."""
    def read(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, group, kind = [], 0, None, None
        for batch in source:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if row[:2] == (group, kind):
                    # Repeated rows of a document bring the same piece.
                    continue
                if size >= SHARD_BYTES and row[0] != group:
                    yield from marked(held)
                    held, size = [], 0
                group, kind = row[:2]
                # Two of a kind stand for all its copies.
                held += [row] * min(row[2], 2)
                size += (len(row[3]) + 1) * min(row[2], 2)
        yield from marked(held)

    def marked(held: list) -> Iterator[pa.RecordBatch]:
        if not held:
            return
        # Zeros separate pieces, so a text's own zero bytes take a value that no UTF-8 text holds.
        text = np.frombuffer(b"\0".join([*(row[3].replace(b"\0", b"\xff") for row in held), b""]), np.uint8)
        offsets = np.cumsum([0, *(len(row[3]) + 1 for row in held)])
        found = repeated_starts(text, length)
        piece = np.searchsorted(offsets, found, "right") - 1
        first = np.flatnonzero(np.concatenate(([True], (np.diff(found) != 1) | (np.diff(piece) != 0)))) if len(found) else np.zeros(0, int)
        last = np.append(first[1:], len(found)) - 1
        group, kind = np.array([row[0] for row in held], np.int64), np.array([row[1] for row in held], np.int64)
        again = np.concatenate(([False], (group[1:] == group[:-1]) & (kind[1:] == kind[:-1])))
        new = ~again[piece[first]]
        first, last = first[new], last[new]
        own = piece[first]
        yield pa.RecordBatch.from_arrays([pa.array(group[own]), pa.array(kind[own]), pa.array((found[first] - offsets[own]).astype(np.int32)),
                                          pa.array((found[last] - offsets[own] + length).astype(np.int32))], ["group", "kind", "from", "to"])

    pieces = pieces.select("group", "kind", "copies", "piece")
    return pieces.repartition("group").sortWithinPartitions("group", "kind").mapInArrow(read, "group long, kind long, from int, to int")


def _blocks(pieces: DataFrame, length: int, width: int) -> DataFrame:
    """Cut pieces into blocks (block, whole, copies, at, piece) of up to ``width`` windows.

    Blocks are counted from the place ``at`` that all windows of a group share: the
    anchor at first, then the stretch common to a block's windows, whose digest is
    ``block``. Equal windows therefore lie in blocks of the same digest. ``group``,
    ``kind`` and ``start`` tell which piece a block comes from.
    """
    columns = {"group": pa.int64(), "kind": pa.int64(), "copies": pa.int64(), "start": pa.int32(), "block": pa.int64(),
               "whole": pa.int64(), "at": pa.int32(), "piece": pa.binary()}

    def read(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            out = []
            for group, kind, copies, piece, at in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if at is None:
                    # Were there an earlier gram like it, the first window would have chosen that one.
                    at = int(np.flatnonzero(_gram_hashes(np.frombuffer(piece, np.uint8)).view(np.int64) == group)[0])
                first, windows = 0, len(piece) - length + 1
                while first < windows:
                    number = (at - first) // width
                    end = at - number * width + 1
                    block, shared = piece[first:min(end, windows) + length - 1], end - 1 - first
                    digests = (xxhash.xxh3_64_intdigest(piece[end - 1:end - width + length], number), xxhash.xxh3_64_intdigest(block, shared))
                    out.append((group, kind, copies, first, *(d - (1 << 63) for d in digests), shared, block))
                    first = end
            for first in range(0, len(out), 10_000):
                parts = zip(*out[first:first + 10_000], strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(parts, columns.values(), strict=True)], list(columns))

    return pieces.select("group", "kind", "copies", "piece", "at").mapInArrow(
        read, "group long, kind long, copies long, start int, block long, whole long, at int, piece binary")


def _divided_matches(pieces: DataFrame, length: int, widths: list[int]) -> DataFrame:
    """The same for pieces (group, kind, copies, at, piece) of groups too large for one shard.

    Their blocks of ``widths[0]`` windows form smaller groups, of which those that are
    still too large are cut further. Blocks of one window are all equal in their group.
    """
    spark, path = pieces.sparkSession, scratch_path(pieces.sparkSession, "divided-segments")
    # Written once, since several steps read the blocks.
    _blocks(pieces, length, widths[0]).write.parquet(f"{path}/blocks")
    blocks = spark.read.parquet(f"{path}/blocks")
    kinds = blocks.groupBy(F.col("block").alias("group"), F.col("whole").alias("kind")).agg(
        F.sum("copies").alias("copies"), F.first("at").alias("at"), F.first("piece").alias("piece"))
    kinds.write.parquet(f"{path}/kinds")
    kinds = spark.read.parquet(f"{path}/kinds")
    groups = kinds.groupBy("group").agg(F.count("*").alias("kinds"), F.sum("copies").alias("all")).filter("all > 1")
    kinds = kinds.join(groups, "group")
    if widths[1:]:
        found = _indexed_matches(kinds.filter(F.col("kinds") <= GROUP_PIECES), length).union(
            _divided_matches(kinds.filter(F.col("kinds") > GROUP_PIECES), length, widths[1:]))
    else:
        found = _indexed_matches(kinds, length)
    found = found.select(F.col("group").alias("block"), F.col("kind").alias("whole"), "from", "to")
    return blocks.drop("piece").join(found, ["block", "whole"]).select(
        "group", "kind", (F.col("start") + F.col("from")).alias("from"), (F.col("start") + F.col("to")).alias("to"))


def remove_repeats(docs: DataFrame, length: int = 200, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row (key, n_bytes, removed, kept) for each document.

    ``removed`` lists the byte spans covered by strings of ``length`` bytes that start
    more than once in the corpus, the same document included; all copies go. ``kept``
    holds the other bytes, which need not be valid text. Matches never cross
    documents. Null texts count as empty. Repeated rows are copies of each other.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text")).withColumn("doc", F.xxhash64("key", "text"))
    found = _all_segments(texts.filter(F.octet_length("text") >= length).select("doc", "text"), length)
    kinds = found.groupBy("anchor", "digest").agg(F.count("*").alias("copies"), F.min("doc").alias("doc"), F.min_by("start", "doc").alias("start"),
                                                  F.first("windows").alias("windows"))
    met = found.groupBy("anchor").count().filter("count > 1").select("anchor")
    # Written once, since every later step needs it; most anchors occur once and are gone by now.
    path = scratch_path(spark, "repeated-segments")
    kinds.join(met, "anchor").write.parquet(path)
    kinds = spark.read.parquet(path)
    large = kinds.groupBy("anchor").count().filter(F.col("count") > GROUP_PIECES).select("anchor")
    few, many = (_cut_out(texts, kinds.join(large, "anchor", how), length) for how in ("left_anti", "left_semi"))
    widths = sorted({max(1, length // 6), max(1, length // 36), 1}, reverse=True)
    marks = _indexed_matches(few, length).union(_divided_matches(many.withColumn("at", F.lit(None).cast("int")), length, widths))
    marks = marks.select(F.col("group").alias("anchor"), F.col("kind").alias("digest"), "from", "to")
    spans = found.join(marks, ["anchor", "digest"]).select("doc", (F.col("start") + F.col("from")).alias("from"), (F.col("start") + F.col("to")).alias("to"))
    spans = spans.groupBy("doc").agg(F.collect_list(F.struct("from", "to")).alias("spans"))

    def apply(rows: pa.Array) -> list:
        sizes, removed, kept = [], [], []
        for value, own in zip(rows.field("text"), rows.field("spans"), strict=True):
            data = value.as_py().encode()
            sizes.append(len(data))
            if not own.is_valid:
                removed.append([])
                kept.append(data)
                continue
            depth = np.zeros(len(data) + 1, np.int64)
            np.add.at(depth, own.values.field("from").to_numpy(), 1)
            np.add.at(depth, own.values.field("to").to_numpy(), -1)
            gone = np.cumsum(depth[:-1]) > 0
            edges = np.flatnonzero(np.diff(gone, prepend=False, append=False)).reshape(-1, 2)
            removed.append([{"start": a, "end": b} for a, b in edges.tolist()])
            kept.append(np.frombuffer(data, np.uint8)[~gone].tobytes())
        return [pa.array(sizes, pa.int64()), pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.binary())]

    joined = texts.join(spans, "doc", "left").select(F.col("key").alias(key), F.struct("text", "spans").alias("pack"))
    return add_from_text(joined, apply, "n_bytes long, removed array<struct<start:long,end:long>>, kept binary", "pack", [key])
