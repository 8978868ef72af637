"""The operators applied to a folder of tables: each function takes (spark, folder) and returns one result table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (byte_bpe, chunk_dedup, decontaminate, exact_dedup, hilbert_shards, importance, language_id, merkle_manifest, repeated_bytes, simhash,
               topk_search, url_reputation)

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def rank_file() -> str:
    """The multilingual rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def _held_out(docs: DataFrame) -> DataFrame:
    """Mark the quarter of the documents that no model may learn from."""
    return docs.withColumn("held_out", F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = _held_out(read_table(spark, folder, "documents"))
    model = language_id.fit(docs.filter("not held_out"))
    return language_id.add_language(docs, model, keep=["doc_id", "held_out"])


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash of 4-word shingles and its group of documents within 4 bits."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"), width=4, radius=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier one holds, and the byte spans that went."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return chunk_dedup.drop_repeated_passages(docs).withColumn(
        "n_removed", F.aggregate("removed", F.lit(0), lambda total, span: total + span["end"] - span["start"]))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document lie in a 10-word window of a benchmark item, and in which items."""
    found = decontaminate.add_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), keep=["doc_id"])
    return found.select("doc_id", "n_words", F.size("leaked_words").cast("long").alias("n_hit"),
                        F.size("leaked_items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("leaked_items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.size("leaked_words") > 0).alias("contaminated"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    ids = byte_bpe.add_token_ids(read_table(spark, folder, "documents"), rank_file(), keep=["doc_id"])
    both = byte_bpe.add_decoded_bytes(ids, rank_file())
    return both.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


def documents_without_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without its 200-byte strings that start anywhere else too."""
    found = repeated_bytes.remove_repeats(read_table(spark, folder, "documents"), 200)
    size = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return found.select("doc_id", "n_bytes", size.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best-scoring other vectors of every fiftieth one."""
    vectors = read_table(spark, folder, "embeddings")
    return topk_search.top_k(vectors, F.col("vec_id") % 50 == 0, k=5)


ADDRESS_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page allowed or blocked by rules or its host's reputation: good pages show documents that have quality and aren't toxic.

    The number at the end of a page's path is the id of its document.
    """
    labels = read_table(spark, folder, "labels")
    outcomes = labels.select(F.col("doc_id").alias("page_id"), ((F.col("quality") == 1) & (F.col("toxic") == 0)).cast("int").alias("good"))
    return url_reputation.judge_pages(read_table(spark, folder, "pages"), outcomes, ADDRESS_RULES,
                                      labelled=url_reputation.document_number(F.col("path")))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in eight shards along a curve through size, language and source."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, folder, "documents").select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                                                         F.crc32(text.cast("binary")).alias("text_crc32"), "lang", "source")
    found = hilbert_shards.assign_shards(docs, ["size", "lang", "source"])
    return found.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A twentieth of the documents of at least 20 words, drawn to resemble the benchmark's wording, and the weights of all."""
    return importance.resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def equal_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the one that stays of its group of equal texts."""
    return exact_dedup.equal_texts(read_table(spark, folder, "documents"))


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in a hash tree, and whether its proof still leads to the root once half of the texts lose their line ends."""
    docs = read_table(spark, folder, "documents")
    fields = ["doc_id", "source", "lang", "n_chars"]
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    stripped = F.when(changed, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    leaves = docs.select("doc_id", "source", merkle_manifest.row_digest(*fields, "text").alias("leaf"),
                         merkle_manifest.row_digest(*fields, stripped).alias("found_leaf"))
    found = merkle_manifest.add_proofs(leaves).withColumn("folded_root", merkle_manifest.fold(F.col("found_leaf"), F.col("path")))
    return found.select("doc_id", "leaf", "subroot", "root", F.sha2(merkle_manifest.siblings(F.col("path")), 256).alias("proof_sha256"),
                        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
