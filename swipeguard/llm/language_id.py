"""Language of a text by its nearest centroid among clustered n-gram vectors.

A text becomes a vector of hashed letter pairs and triples, weighted by TF-IDF and
scaled to length one. Each language has several centroids, found by clustering a
bounded sample of labelled texts, since one language holds different kinds of text.
The nearest centroid by cosine names the language; a text too far from all is rejected.
How far is too far depends on the text's length and is learned for each language from
labelled texts that the centroids they are compared with have not seen.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .text_batches import add_from_text, lowered_bytes, text_runs

BUCKETS = 4096
UNKNOWN = "und"
# A text's cosine may fall to this share of what nearly all labelled texts of its language reach.
LEAST_SHARE = 0.6


def _letter_table() -> np.ndarray:
    """Lower-cased bytes of letters and of everything beyond ASCII; zero for the rest."""
    table = lowered_bytes()
    table[:97] = np.where(np.isin(np.arange(97), np.arange(65, 91)), table[:97], 0)
    table[123:128] = 0
    return table


def gram_counts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How often each hashed byte pair and triple occurs in each text of a run; grams hold no two gaps in a row."""
    letters = _letter_table()[data].astype(np.uint32)
    rows = len(bounds) - 1
    row = np.repeat(np.arange(rows, dtype=np.int64) * BUCKETS, np.diff(bounds))
    edge = np.zeros(len(data) + 2, bool)
    edge[bounds] = True
    counts = np.zeros(rows * BUCKETS)
    pair = letters[:-1] * np.uint32(257) + letters[1:]
    pair_ok = (pair > 0) & ~edge[1:len(data)]
    hashed = (pair * np.uint32(2654435761)) >> np.uint32(20)
    counts += np.bincount(row[:-1][pair_ok] + hashed[pair_ok], minlength=len(counts))
    triple = pair[:-1] * np.uint32(263) + letters[2:] + np.uint32(1)
    triple_ok = pair_ok[:-1] & pair_ok[1:]
    hashed = (triple * np.uint32(2246822519)) >> np.uint32(20)
    counts += np.bincount(row[:-2][triple_ok] + hashed[triple_ok], minlength=len(counts))
    return counts.reshape(rows, BUCKETS)


def expected_cosine(grams: np.ndarray) -> np.ndarray:
    """About how near texts of so many grams come to their language's centroid: short ones hold few of its grams."""
    return np.sqrt(grams / (grams + 400))


@dataclass
class LanguageModel:
    """Centroids of unit length, the language and least share of the expected cosine of each, and the gram weights."""

    languages: list[str]
    centroids: np.ndarray
    weights: np.ndarray
    least_shares: np.ndarray

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        return _scaled(np.log1p(counts).astype(np.float32) * self.weights)

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """The language of each text, its cosine to that centroid and whether it is rejected; ``und`` and 0 for texts without letters."""
        found, scores, rejected = [], [], []
        for first, data, bounds in text_runs(texts, run_rows=512):
            counts = gram_counts(data, bounds)
            cosine = self.vectors(counts) @ self.centroids.T
            best = cosine.argmax(axis=1) if cosine.size else np.zeros(len(cosine), int)
            least = self.least_shares[best] * expected_cosine(counts.sum(axis=1)) if cosine.size else np.zeros(len(cosine))
            plain = ((data | 0x20) >= 97) & ((data | 0x20) <= 122)
            letters = np.concatenate(([0], np.cumsum(plain)))[bounds]
            for i in range(len(bounds) - 1):
                known = cosine.size and (letters[i + 1] > letters[i] or any(c.isalpha() for c in texts[first + i].as_py() or ""))
                found.append(self.languages[best[i]] if known else UNKNOWN)
                scores.append(float(np.clip(cosine[i, best[i]], 0, 1)) if known else 0.0)
                rejected.append(not known or scores[-1] < least[i])
        return found, np.array(scores, float), np.array(rejected, bool)


def _scaled(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def _clustered(vectors: np.ndarray, clusters: int) -> np.ndarray:
    """Centroids of unit length: seeds are spread out, then moved to the mean of the vectors nearest to them."""
    centres = vectors[:1]
    while len(centres) < min(clusters, len(vectors)):
        centres = np.concatenate([centres, vectors[[(vectors @ centres.T).max(axis=1).argmin()]]])
    for _ in range(12):
        nearest = (vectors @ centres.T).argmax(axis=1)
        centres = np.concatenate([_scaled(vectors[nearest == k].mean(axis=0, keepdims=True)) if (nearest == k).any() else centres[k:k + 1]
                                  for k in range(len(centres))])
    return centres


def _least_share(vectors: np.ndarray, grams: np.ndarray, clusters: int) -> float:
    """The share of the expected cosine under which texts of a language are rejected; each half is compared with centroids of the other."""
    if len(vectors) < 2:
        return 0.0
    shares = [(vectors[half::2] @ _clustered(vectors[1 - half::2], clusters).T).max(axis=1) / expected_cosine(np.maximum(grams[half::2], 1))
              for half in (0, 1)]
    return LEAST_SHARE * float(np.quantile(np.concatenate(shares), 0.01))


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang", sample: int = 200, clusters: int = 4) -> LanguageModel:
    """Learn centroids from at most ``sample`` different texts of each language, chosen by a hash of the text.

    Rows with a null text or language are left out. Only the sample's vectors reach
    the driver. Without any labelled text, the model answers ``und`` to everything.
    """
    rows = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text")).filter("lang is not null and text is not null")
    rows = rows.withColumn("h", F.xxhash64("text"))
    sizes = rows.select("lang", "h").distinct().groupBy("lang").count()
    # Thin by hash first, so that only a few whole texts are sorted.
    few = (rows.join(F.broadcast(sizes), "lang")
           .filter(F.pmod(F.col("h"), F.greatest(F.lit(1), F.col("count").cast("long") / (3 * sample)).cast("long")) == 0)
           .groupBy("lang", "h").agg(F.first("text").alias("text")))
    few = few.withColumn("n", F.row_number().over(Window.partitionBy("lang").orderBy("h"))).filter(F.col("n") <= sample)

    def compute(texts: pa.Array) -> list:
        found = [np.log1p(gram_counts(data, bounds)).astype(np.float32).tobytes() for _, data, bounds in text_runs(texts, run_rows=1)]
        return [pa.array(found, pa.binary())]

    taken = add_from_text(few, compute, "vector binary", keep=["lang", "h"]).collect()
    taken = sorted((r.lang, r.h, bytes(r.vector)) for r in taken)
    counts = np.frombuffer(b"".join(v for _, _, v in taken), np.float32).reshape(-1, BUCKETS)
    named = np.array([name for name, _, _ in taken])
    weights = (np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))) + 1).astype(np.float32)
    vectors, grams = _scaled(counts * weights), np.expm1(counts).sum(axis=1)
    languages, least_shares, centroids = [], [], [np.zeros((0, BUCKETS), np.float32)]
    for name in sorted(set(named.tolist())):
        own = _clustered(vectors[named == name], clusters)
        centroids.append(own)
        languages += [name] * len(own)
        least_shares += [_least_share(vectors[named == name], grams[named == name], clusters)] * len(own)
    return LanguageModel(languages, np.concatenate(centroids), weights, np.array(least_shares))


def add_language(docs: DataFrame, model: LanguageModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred``, ``score`` (cosine to the nearest centroid) and ``rejected``.

    Null texts and texts without letters are ``und`` with score 0 and rejected; so are
    texts whose score is under the model's limit for their length, which keep the nearest language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(texts: pa.Array) -> list:
        found, scores, rejected = shared.value.predict(texts)
        return [pa.array(found, pa.string()), pa.array(scores), pa.array(rejected)]

    return add_from_text(docs, compute, "lang_pred string, score double, rejected boolean", text, keep)
