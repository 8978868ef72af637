"""Exact nearest vectors of many queries: blocks of queries meet a ball tree of each shard."""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root
from .ball_tree import BallTree

SHARD_ROWS = 16384
# Scores are exact up to this inner product, where doubles stop holding every integer.
LARGEST_SCORE = 1 << 53


def scaled(vector: str, scale: int) -> tuple[Column, Column]:
    """The vector with each component as floor(scale * component), and whether it can take part: no null or non-finite component."""
    whole = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * scale).cast("long"))
    broken = F.exists(F.col(vector), lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return whole, F.col(vector).isNotNull() & (F.size(vector) > 0) & ~broken


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, key: str = "vec_id", vector: str = "embedding", scale: int = 256,
          shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The k best-scoring other vectors (query_id, rank, key, score) of every row where ``is_query`` holds.

    Scores are inner products of the scaled integer vectors; ties go to the smaller
    key. A query is first searched in one shard; its kth score there is the floor
    from which it starts in all others, so most of their nodes are never opened.
    Only vectors of the same length are compared. Rows that repeat a key are all
    candidates, but none for a query with their own key. Of query rows that repeat a
    key, the one with the smallest vector is searched.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    whole, usable = scaled(vector, scale)
    rows = vectors.filter(F.col(key).isNotNull() & usable).select(F.col(key).cast("long").alias("key"), whole.alias("v"), is_query.alias("query"))
    rows = rows.withColumn("size", F.size("v")).withColumn("query", F.coalesce("query", F.lit(False)))
    rows = rows.checkpoint()
    count = rows.count()
    shards = max(1, -(-count // shard_rows))
    # A shard takes every row by a hash of row and key, so many equal vectors spread out too.
    rows = rows.withColumn("shard", F.pmod(F.xxhash64("key", F.lit("shard")), F.lit(shards)).cast("int"))

    def build(group: pa.Table) -> pa.Table:
        keys, size = group.column("key").to_numpy(), group.column("size")[0].as_py()
        points = group.column("v").combine_chunks().flatten().to_numpy().reshape(-1, size)
        wanted = np.flatnonzero(group.column("query").to_numpy())
        # A key's rows lie in one shard, so its first row by vector is found here.
        wanted = wanted[np.lexsort((*points[wanted].T[::-1], keys[wanted]))]
        wanted = wanted[np.unique(keys[wanted], return_index=True)[1]]
        if float(np.abs(points).max()) ** 2 * size >= LARGEST_SCORE:
            raise ValueError("vector components are too large for exact scores")
        return pa.table({"size": [size], "shard": [group.column("shard")[0].as_py()], "tree": [pickle.dumps(vars(BallTree.build(keys, points.astype(np.int32))))],
                         "queries": [pickle.dumps((keys[wanted], points[wanted].astype(np.float64), np.full(len(wanted), -np.inf)))]},
                        schema=pa.schema([("size", pa.int32()), ("shard", pa.int32()), ("tree", pa.binary()), ("queries", pa.binary())]))

    built = rows.groupBy("size", "shard").applyInArrow(build, "size int, shard int, tree binary, queries binary").checkpoint()

    hit = pa.struct([("query_id", pa.int64()), ("key", pa.int64()), ("score", pa.int64())])

    def search(tree: BallTree, block: bytes) -> tuple[list, bytes]:
        """The hits of a block of queries in one tree, and the block with the floors found there."""
        keys, queries, floors = pickle.loads(block)
        found = tree.search(keys, queries, floors, k)
        hits = [{"query_id": q, "key": x, "score": s} for q, (near, scores) in zip(keys.tolist(), found, strict=True)
                for x, s in zip(near.tolist(), scores.tolist(), strict=True)]
        floors = np.array([s[-1] if len(s) == k else floor for (_, s), floor in zip(found, floors, strict=True)])
        return hits, pickle.dumps((keys, queries, floors))

    def search_own(source):
        """Each row holds a tree and the queries among its own rows."""
        for batch in source:
            for row in range(batch.num_rows):
                size, shard, tree, block = (column[row] for column in batch.columns)
                hits, block = search(BallTree(**pickle.loads(tree.as_py())), block.as_py())
                yield pa.RecordBatch.from_arrays([pa.array([size.as_py()], pa.int32()), pa.array([shard.as_py()], pa.int32()),
                                                  pa.array([hits], pa.list_(hit)), pa.array([block], pa.binary())], ["size", "shard", "hits", "queries"])

    def search_others(source):
        """A tree comes first, then every block of queries that it is to answer, one at a time."""
        tree = None
        for batch in source:
            for block, data in zip(batch.column("block").to_pylist(), batch.column("data"), strict=True):
                if block is None:
                    tree = BallTree(**pickle.loads(data.as_py()))
                else:
                    yield pa.RecordBatch.from_arrays([pa.array([search(tree, data.as_py())[0]], pa.list_(hit))], ["hits"])

    # First each block in the tree of its own shard, then, with the floors found there, in every other shard's.
    # Trees are much larger than blocks: each one is moved once, and the blocks come to it.
    found = "hits array<struct<query_id:long,key:long,score:long>>"
    own = built.repartition(shards, "size", "shard").mapInArrow(search_own, f"size int, shard int, {found}, queries binary").checkpoint()
    trees = built.select("size", "shard", F.lit(None).cast("int").alias("block"), F.col("tree").alias("data"))
    others = own.select("size", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.col("shard").alias("block"), F.col("queries").alias("data"))
    others = others.filter("shard <> block").join(built.select("size", "shard"), ["size", "shard"], "left_semi")
    others = (trees.unionByName(others).repartition(shards, "size", "shard").sortWithinPartitions("size", "shard", F.asc_nulls_first("block"))
              .mapInArrow(search_others, found))
    hits = own.select(F.explode("hits").alias("h")).union(others.select(F.explode("hits").alias("h"))).select("h.*")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "key"))
    return hits.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", F.col("key").alias(key), "score")

