"""A manifest of hash trees over a dataset: one root for all rows, and a short proof for each.

Every group of rows has a tree of its own, and the groups' roots form the top tree.
Rows are dealt into aligned blocks. A block keeps each level of its part of the tree as
one string of hex digests: fixed-width substrings of a level hash to the next one, and
the substrings beside a node are its siblings. The blocks' roots are the leaves of the
next round, until every tree has one root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root
from .ordering import add_running_start

FANOUT = 3
# Levels that one block covers; a block holds FANOUT ** BLOCK_LEVELS nodes.
BLOCK_LEVELS = 6
HEX = 64

PATH = "array<struct<left: binary, right: binary>>"


def digest(*parts: Column) -> Column:
    """SHA-256 of the parts one after another, as lower-case hex text."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def row_digest(*columns: Column | str) -> Column:
    """The digest of a row: each value as its size in bytes, a colon and its text; ``-`` for null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return digest(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to with the siblings of its path."""
    return F.aggregate(path, leaf, lambda node, beside: digest(beside["left"], node.cast("binary"), beside["right"]))


def siblings(path: Column) -> Column:
    """All siblings of a path as one text, level by level, each from left to right."""
    return F.aggregate(path, F.lit("").cast("binary"), lambda text, beside: F.concat(text, beside["left"], beside["right"]))


def _part(level: Column, first: Column, count: Column) -> Column:
    """``count`` digests of a level, from number ``first`` on."""
    return F.substring(level, (first * HEX + 1).cast("int"), (count * HEX).cast("int"))


def _parents(level: Column) -> Column:
    """The next level: the digests of every FANOUT consecutive nodes."""
    runs = F.sequence(F.lit(0), F.ceil(F.octet_length(level) / (FANOUT * HEX)).cast("int") - 1)
    hashed = F.transform(runs, lambda run: F.sha2(_part(level, run * FANOUT, F.lit(FANOUT)), 256))
    return F.array_join(hashed, "").cast("binary")


def _beside(levels: Column, place: Column) -> Column:
    """The siblings of the block's node at ``place`` on every level below the last."""
    widths = F.array(*(F.lit(FANOUT ** i) for i in range(BLOCK_LEVELS)))

    def on_level(level: Column, i: Column) -> Column:
        own = F.floor(place / F.element_at(widths, i + 1))
        first = own - own % FANOUT
        return F.struct(_part(level, first, own - first).alias("left"), _part(level, own + 1, first + FANOUT - 1 - own).alias("right"))

    return F.transform(F.slice(levels, 1, F.size(levels) - 1), on_level)


def _climb(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Add ``path`` to nodes (tree, place, size, digest, payload), and find the ``root`` of each tree.

    ``place`` counts a tree's nodes from 0, and ``size`` is their number. Each round
    gathers the nodes of a block, so no task ever holds more of a tree than that.
    """
    width = FANOUT ** BLOCK_LEVELS
    if (nodes.agg(F.max("size")).first()[0] or 1) == 1:
        return nodes.withColumn("path", F.array().cast(PATH)), nodes.select("tree", F.col("digest").alias("root"))
    # A tree of more than one block climbs all levels of each; a single block stops at its root.
    climbed = F.size(F.filter(F.array(*(F.lit(FANOUT ** i) for i in range(BLOCK_LEVELS))), lambda n: n < F.col("size")))
    steps = F.slice(F.sequence(F.lit(1), F.lit(BLOCK_LEVELS)), F.lit(1), climbed)
    leaves = F.array_join(F.transform("nodes", lambda n: n["digest"]), "").cast("binary")
    blocks = (nodes.groupBy("tree", F.floor(F.col("place") / width).alias("block"), "size")
              .agg(F.sort_array(F.collect_list(F.struct("place", "digest", "payload"))).alias("nodes"))
              .withColumn("levels", F.aggregate(steps, F.array(leaves), lambda levels, _: F.concat(levels, F.array(_parents(F.element_at(levels, -1))))))
              .checkpoint())
    tops = blocks.select("tree", F.col("block").alias("place"), F.ceil(F.col("size") / width).alias("size"),
                         F.element_at("levels", -1).cast("string").alias("digest"), F.lit(None).cast("string").alias("payload"))
    upper, roots = _climb(tops)
    above = upper.select("tree", F.col("place").alias("block"), F.col("path").alias("above"))
    each = blocks.join(above, ["tree", "block"]).select("tree", "levels", "above", F.explode("nodes").alias("node"))
    beside = _beside(F.col("levels"), F.col("node.place") % width)
    return each.select("tree", "node.place", "node.digest", "node.payload", F.concat(beside, "above").alias("path")), roots


def add_proofs(rows: DataFrame, key: str = "doc_id", group: str = "source", leaf: str = "leaf") -> DataFrame:
    """Add each row's place in the manifest: ``subroot`` of its group, ``root`` of the dataset and its ``path``.

    ``leaf`` holds the rows' digests (see ``row_digest``). A group's rows are ordered by
    key, groups by name, null first. Rows that repeat a key are ordered by digest; those
    that tie in it as well are the same to the tree. ``path`` holds, from the leaf up,
    the siblings to the left and right (see ``fold``). An empty table has no rows and no root.
    """
    checkpoint_root(rows.sparkSession)
    # Dealing by ranges reads its input twice, so the digests are stored first.
    leaves = rows.select(F.col(group).alias("group"), F.col(key).alias("key"), F.col(leaf).alias("digest"),
                         F.struct(*rows.columns).alias("payload")).checkpoint()
    placed, _ = add_running_start(leaves, ["group", "key", "digest"])
    groups, count = add_running_start(placed.groupBy(F.col("group").alias("name")).agg(F.min("start").alias("first"), F.count("*").alias("size")),
                                      ["name"], name="tree")
    nodes = placed.join(groups, F.col("group").eqNullSafe(F.col("name")))
    inner, subroots = _climb(nodes.select("tree", (F.col("start") - F.col("first")).alias("place"), "size", "digest", "payload"))
    tops = subroots.select(F.lit(0).alias("tree"), F.col("tree").alias("place"), F.lit(count).alias("size"),
                           F.col("root").alias("digest"), F.lit(None).cast("string").alias("payload"))
    outer, _ = _climb(tops)
    upper = outer.select(F.col("place").alias("tree"), F.col("digest").alias("subroot"), fold(F.col("digest"), F.col("path")).alias("root"),
                         F.col("path").alias("above"))
    return inner.join(upper, "tree").select("payload.*", "subroot", "root", F.concat("path", "above").alias("path"))
