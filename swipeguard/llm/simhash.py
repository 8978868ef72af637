"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

A fingerprint summarises a text's word shingles in 64 bits. Two fingerprints within
``radius`` bits agree wholly in at least two of ``radius + 2`` bit blocks, so
candidates meet under the value of some pair of blocks. Within such a bucket the
fingerprints lie as vertical bit planes: one bitwise operation compares 64 of them,
and carry-save counters add up the differing bits until all exceed the radius.
Each bucket reports a spanning set of links, never all its pairs.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.components import smallest_reachable
from ..session import checkpoint_root
from .text_batches import add_from_text, lowered_bytes, text_runs, word_bounds

PIVOTS = 256
BLOCK_ROWS = 2048


def _run_fingerprints(data: np.ndarray, bounds: np.ndarray, width: int) -> np.ndarray:
    """The fingerprint of each text of a run."""
    found = np.zeros(len(bounds) - 1, np.uint64)
    inside = ~((data == 0x20) | ((data >= 0x09) & (data <= 0x0D)))
    starts, ends, rows = word_bounds(inside, bounds)
    if not len(starts):
        return found
    # Write the words anew with one space after each, so a shingle is one slice.
    lengths = ends - starts
    at = np.cumsum(lengths + 1) - lengths - 1
    joined = np.full(int(at[-1] + lengths[-1]), 0x20, np.uint8)
    source = np.flatnonzero(inside)
    joined[source + np.repeat(at - starts, lengths)] = lowered_bytes()[data[source]]
    joined = joined.tobytes()
    words = np.bincount(rows, minlength=len(found))
    first_word = np.cumsum(words) - words
    place = np.arange(len(starts)) - first_word[rows]
    first = np.flatnonzero((place == 0) | (place + width <= words[rows]))
    last = np.minimum(first + width, first_word[rows[first]] + words[rows[first]]) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in zip(at[first].tolist(), (at[last] + lengths[last]).tolist())),
                         np.uint64, len(first))
    split = np.searchsorted(rows[first], np.arange(len(found) + 1))
    for row in np.flatnonzero(np.diff(split)):
        ones = np.zeros(64, np.int64)
        for a in range(split[row], split[row + 1], 1 << 16):
            part = hashes[a:min(a + (1 << 16), split[row + 1])].astype(">u8").view(np.uint8).reshape(-1, 8)
            ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
        found[row] = np.packbits(2 * ones > split[row + 1] - split[row]).view(">u8")[0]
    return found


def add_fingerprints(docs: DataFrame, text: str = "text", width: int = 5, keep: list[str] | None = None) -> DataFrame:
    """Add ``fingerprint``, a 64-bit SimHash of the lower-cased text's shingles of ``width`` words.

    Repeated shingles count each time. A text of fewer words is one shingle; a text
    without words, or null, has the fingerprint zero.
    """
    def compute(texts: pa.Array) -> list:
        parts = [_run_fingerprints(data, bounds, width) for _, data, bounds in text_runs(texts)]
        return [np.concatenate([np.zeros(0, np.uint64), *parts]).view(np.int64)]

    return add_from_text(docs, compute, "fingerprint long", text, keep)


def _planes(prints: np.ndarray) -> np.ndarray:
    """Bit planes: row b holds bit b of every fingerprint, 64 fingerprints to a word."""
    padded = np.zeros(-(-len(prints) // 64) * 64, np.uint64)
    padded[:len(prints)] = prints
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view(np.uint64)


def near(pivots: np.ndarray, others: np.ndarray, radius: int, allowed: np.ndarray) -> np.ndarray:
    """Which of ``others`` lie within ``radius`` bits of each pivot, among the pairs that ``allowed`` marks."""
    planes = _planes(others)
    shape = (len(pivots), planes.shape[1])
    packed = np.zeros((len(pivots), planes.shape[1] * 8), np.uint8)
    packed[:, :-(-allowed.shape[1] // 8)] = np.packbits(~allowed, axis=1, bitorder="little")
    beyond = packed.view(np.uint64)
    tail = len(others) % 64
    if tail:
        beyond[:, -1] |= ~np.uint64((1 << tail) - 1)
    # counters[k] holds bit k of every pair's distance so far; they start so that a distance over the radius overflows.
    size = radius.bit_length()
    start = (1 << size) - 1 - radius
    full = ~np.uint64(0)
    counters = [np.full(shape, full if start >> k & 1 else 0, np.uint64) for k in range(size)]
    sign = np.where((pivots[None, :] >> np.arange(64, dtype=np.uint64)[:, None]) & np.uint64(1), full, np.uint64(0))
    for bit in range(0, 64, 2):
        x = planes[bit] ^ sign[bit][:, None]
        y = planes[bit + 1] ^ sign[bit + 1][:, None]
        if size:
            # A carry-save adder takes two planes into the lowest counter and hands on one carry.
            half = counters[0] ^ x
            carry = (counters[0] & x) | (half & y)
            counters[0] = half ^ y
            for k in range(1, size):
                counters[k], carry = counters[k] ^ carry, counters[k] & carry
        else:
            carry = x | y
        beyond |= carry
        if bit % 8 == 6 and (beyond == full).all():
            return np.zeros(allowed.shape, bool)
    return ~np.unpackbits(beyond.view(np.uint8), axis=1, bitorder="little", count=len(others)).astype(bool)


def _join_groups(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Give all rows that the links connect the smallest label among them."""
    while True:
        low = np.minimum(labels[left], labels[right])
        if (labels[left] == low).all() and (labels[right] == low).all():
            return labels
        for side in (left, right):
            np.minimum.at(labels, labels[side], low)
        while (labels != labels[labels]).any():
            labels = labels[labels]


def _bucket_links(group: np.ndarray, prints: np.ndarray, part: np.ndarray, crossing: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Spanning links among rows sorted by group. Where ``crossing`` holds, only rows of different parts are compared."""
    labels = np.arange(len(prints))
    end = np.searchsorted(group, group, "right")
    for first in range(0, len(prints), PIVOTS):
        last = min(first + PIVOTS, len(prints))
        stop = int(end[last - 1])
        allowed = group[first:last, None] == group[None, first:stop]
        allowed &= ~crossing[first:last, None] | (part[first:last, None] != part[None, first:stop])
        allowed &= np.arange(first, last)[:, None] < np.arange(first, stop)[None, :]
        if allowed.any():
            i, j = np.nonzero(near(prints[first:last], prints[first:stop], radius, allowed))
            if len(i):
                labels = _join_groups(labels, i + first, j + first)
    linked = np.flatnonzero(labels != np.arange(len(labels)))
    return linked, labels[linked]


def fingerprint_links(prints: DataFrame, radius: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Links (src, dst) between nodes of ``prints`` (node, fingerprint) that connect all within ``radius`` bits.

    A bucket of more than ``block_rows`` fingerprints is cut into blocks, and each
    pair of blocks is compared by a task of its own.
    """
    cuts = [64 * k // (radius + 2) for k in range(radius + 3)]
    masks = [sum(((1 << cuts[k + 1]) - 1) ^ ((1 << cuts[k]) - 1) for k in pair) for pair in combinations(range(radius + 2), 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    tables = F.explode(F.array(*(F.struct(F.lit(t).alias("t"), F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")).alias("k"))
                                 for t, m in enumerate(signed))))
    keyed = prints.select("node", "fingerprint", tables.alias("b")).select("node", "fingerprint", "b.t", "b.k")
    sizes = keyed.groupBy("t", "k").count().filter("count > 1")
    blocks = F.ceil(F.col("count") / block_rows).cast("int")
    met = (keyed.join(sizes, ["t", "k"]).withColumn("blocks", blocks)
           .withColumn("part", F.pmod(F.xxhash64("fingerprint", F.lit("block")), "blocks").cast("int"))
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
           .select("t", "k", F.least("part", "other").alias("p"), F.greatest("part", "other").alias("q"), "part", "node", "fingerprint"))
    bucket = ["t", "k", "p", "q"]

    def compare(source):
        rest = None
        for batch in source:
            table = pa.Table.from_batches([batch] if rest is None else [*rest, batch])
            keys = [table.column(name).to_numpy() for name in bucket]
            new = np.concatenate(([True], np.any([k[1:] != k[:-1] for k in keys], axis=0))) if len(table) else np.zeros(0, bool)
            whole = int(np.flatnonzero(new)[-1]) if len(table) else 0
            rest = table.slice(whole).to_batches()
            yield from links(table.slice(0, whole), new[:whole])
        if rest:
            table = pa.Table.from_batches(rest)
            yield from links(table, np.arange(len(table)) == 0)

    def links(table, new):
        if len(table) < 2:
            return
        column = lambda name: table.column(name).to_numpy()
        node = column("node")
        a, b = _bucket_links(np.cumsum(new), column("fingerprint").view(np.uint64), column("part"), column("p") != column("q"), radius)
        yield pa.RecordBatch.from_arrays([pa.array(node[a]), pa.array(node[b])], ["src", "dst"])

    return met.repartition(*bucket).sortWithinPartitions(*bucket).mapInArrow(compare, "src long, dst long").distinct()


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, radius: int = 3) -> DataFrame:
    """One row (key, fingerprint, component_id) for each row with a key.

    ``component_id`` is the smallest key reachable over fingerprints that differ in at
    most ``radius`` bits. Equal fingerprints are compared once, whatever the number of
    their documents. Rows whose key is null take no part. Rows that repeat a key each
    keep a row, with their own fingerprint and that fingerprint's component.
    """
    checkpoint_root(docs.sparkSession)
    source = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).filter("key is not null")
    prints = add_fingerprints(source, width=width, keep=["key"]).checkpoint()
    nodes = prints.groupBy("fingerprint").agg(F.min("key").alias("node"))
    reached = smallest_reachable(fingerprint_links(nodes, radius))
    named = nodes.join(reached, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "fingerprint").select(F.col("key").alias(key), "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, radius: int = 3) -> DataFrame:
    """Keep exactly one row of each group of near duplicates: that of the smallest key, or one without a key if none has any.

    Rows are told apart by a digest of key and text, so different texts under one key do
    no harm. Of rows that agree in both, one is as good as another.
    """
    checkpoint_root(docs.sparkSession)
    whole = F.concat(F.coalesce(F.col(key).cast("string"), F.lit("")), F.lit(":"), F.coalesce(F.col(text), F.lit("")))
    named = docs.withColumn("__row", F.unhex(F.sha2(whole.cast("binary"), 256)))
    prints = add_fingerprints(named.select("__row", F.col(key).alias("__key"), F.col(text).alias("__text")), "__text", width, ["__row", "__key"]).checkpoint()
    reached = smallest_reachable(fingerprint_links(prints.select("fingerprint", F.col("fingerprint").alias("node")).distinct(), radius))
    grouped = prints.join(reached, F.col("fingerprint") == F.col("node"), "left").withColumn("__group", F.coalesce("component", "fingerprint"))
    order = F.struct(F.col("__key").isNull(), F.col("__key"), F.col("__row").alias("row"))
    first = grouped.groupBy("__group").agg(F.min(order).alias("first"))
    dropped = grouped.join(first, "__group").filter(F.col("__row") != F.col("first.row")).select("__row").distinct()
    rest = named.join(dropped, "__row", "left_anti")
    if not prints.groupBy("__row").count().filter("count > 1").isEmpty():
        rest = rest.dropDuplicates(["__row"])
    return rest.select(*docs.columns)
