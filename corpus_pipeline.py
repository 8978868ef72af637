"""From raw documents to token ids: one stage after another, each written as Parquet and read by the next.

Every stage takes (spark, docs, folder), where ``folder`` holds the other tables, and
works on all documents that the stages before it kept. All but the last return the
columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from swipeguard.llm import byte_bpe, chunk_dedup, decontaminate, language_id, queries, simhash
from swipeguard.session import scratch_path


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters and those far from every language."""
    named = language_id.add_language(docs.withColumn("__text", docs["text"]), language_id.fit(docs), "__text", docs.columns)
    return named.filter("not rejected").select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, width=4, radius=4)


def without_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document holds."""
    return chunk_dedup.drop_repeated_passages(docs).select(*docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of benchmark items."""
    return decontaminate.remove_leaks(docs, queries.read_table(spark, folder, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the texts that are left."""
    return byte_bpe.add_token_ids(docs, queries.rank_file())


STAGES = [
    ("language_id", known_languages),
    ("near_duplicates", one_of_each_group),
    ("repeated_passages", without_repeats),
    ("decontamination", without_benchmark),
    ("tokens", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder; stage outputs go to the shared scratch folder."""
    docs = queries.read_table(spark, folder, "documents")
    out = scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
