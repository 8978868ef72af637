"""Importance resampling, exact dedup and the hash-tree manifest against plain versions."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from swipeguard.llm import exact_dedup, importance, merkle_manifest, queries

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
UPPER = {i: i + 32 for i in range(65, 91)}


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def features(text):
    words = WORDS.findall((text or "").translate(UPPER))
    return len(words), [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def resampled(docs, target, min_words, percent):
    """Every document's row of the sample, with all word runs spelled out."""
    bucket = lambda run: zlib.crc32(run.encode()) % 10_000
    s = Counter(bucket(f) for _, text in docs for f in features(text)[1])
    t = Counter(bucket(f) for text in target for f in features(text)[1])
    s_all, t_all = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s_all + 10_000) / ((s[b] + 1) * (t_all + 10_000))))
    rows = {}
    for key, text in docs:
        n, runs = features(text)
        weight = sum(gain(bucket(f)) for f in runs)
        h = int(sha(f"42:{key}")[:8], 16)
        rows[key] = [n, len(runs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))]
    order = sorted((key for key in rows if rows[key][0] >= min_words), key=lambda key: (-rows[key][3], key))
    ranks = {key: i + 1 for i, key in enumerate(order[:percent * len(order) // 100])}
    return {(key, *row[1:], ranks.get(key)) for key, row in rows.items()}


def random_texts(rng, n):
    vocabulary = ["a", "B", "ab", "été", "漢字", "x9", "word", "Words", "long" * 30, "ÀÉ"]
    marks = [" ", "  ", "\n", "\t-", "_", ".", "\0", "[", "`"]
    return ["".join(rng.choice(vocabulary) + rng.choice(marks) for _ in range(rng.randrange(60))) for _ in range(n)]


def test_resampling_equals_spelled_out_word_runs(spark, monkeypatch):
    rng = random.Random(5)
    texts = [None, "", " ", "-", "one", "one two", *random_texts(rng, 120)]
    texts += texts[6:12]
    target = [None, *random_texts(rng, 10), "one two one two"]
    docs = list(enumerate(texts))
    expected = resampled(docs, target, 8, 30)
    frame = spark.createDataFrame([(*row, 0) for row in docs], "doc_id long, text string, weight int")
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    for run_bytes, step_words in ((1 << 23, 1 << 18), (50, 7)):
        monkeypatch.setattr(importance, "RUN_BYTES", run_bytes)
        monkeypatch.setattr(importance, "STEP_WORDS", step_words)
        rows = list(importance._features(frame.toArrow().column("text").combine_chunks(), 3, 10_000))
        assert sum(len(r) for _, r, _ in rows) == sum(row[1] for row in expected)
        for n in (1, 2, 3):
            found = Counter((int(r), int(b)) for size, rs, bs in rows if size == n for r, b in zip(rs, bs, strict=True))
            assert found == Counter((key, zlib.crc32(f.encode()) % 10_000) for key, text in docs for f in features(text)[1] if f.count(" ") == n - 1)
    assert {tuple(r) for r in importance.resample(frame, wanted, percent=30, min_words=8).collect()} == expected
    assert importance.resample(frame.limit(0), wanted).count() == 0
    assert importance.resample(frame, wanted.limit(0)).count() == len(texts)


def test_resampling_keeps_rows_that_repeat_or_lack_a_key(spark):
    frame = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b"), (2, "c " * 100_000)], "doc_id long, text string")
    rows = importance.resample(frame, frame, percent=100, min_words=2).collect()
    assert sorted((r.doc_id or 0, r.rank or 0) for r in rows)[0] == (0, 0)
    assert sorted(r["rank"] for r in rows if r["rank"]) == [1, 2, 3]
    assert max(r.n_features for r in rows) == 3 * 100_000 - 3


def test_chunk_hashes_combine_to_the_hash_of_the_text():
    rng = np.random.default_rng(1)
    sizes = [0, 1, 5, 0, exact_dedup.CHUNK_BYTES, exact_dedup.CHUNK_BYTES + 1, 3 * exact_dedup.STEP_BYTES + 7, 0]
    data = rng.integers(0, 256, sum(sizes)).astype(np.uint8)
    bounds = np.concatenate(([0], np.cumsum(sizes)))
    expected = []
    for a, b in zip(bounds[:-1], bounds[1:]):
        whole = [0, 0]
        for byte in data[a:b].tolist():
            whole = [(w * base + byte) % exact_dedup.MODULUS for w, base in zip(whole, exact_dedup.BASES)]
        expected.append(whole[0] << 31 | whole[1])
    assert exact_dedup.fingerprints(data, bounds).tolist() == expected


@pytest.mark.parametrize("bases", [exact_dedup.BASES, (1, 1)])
def test_equal_texts_equal_a_grouping_of_the_texts(spark, bases):
    """Under base 1 all texts of the same letters collide, so only the comparison tells them apart."""
    rng = random.Random(8)
    long = "".join(rng.choice("abc\n") for _ in range(40_000))
    texts = [None, "", "", "ab", "ba", "AB", "Ab", "É", "é", "bA", long, long.upper(), "b" + long, long + "b", *("abc" for _ in range(50))]
    docs = [(i * 7 % 101, text) for i, text in enumerate(texts)]
    groups = defaultdict(list)
    for key, text in docs:
        groups[(text or "").translate(UPPER)].append(key)
    expected = {(key, max(same), len(same), key == max(same), sha(text)) for text, same in groups.items() for key in same}
    frame = spark.createDataFrame([(*row, "x") for row in docs], "doc_id long, text string, fingerprint string")
    assert {tuple(r) for r in exact_dedup.equal_texts(frame, bases=bases).collect()} == expected
    assert exact_dedup.equal_texts(frame.limit(0)).count() == 0


def test_one_row_of_a_repeated_key_stays(spark):
    frame = spark.createDataFrame([(3, "a"), (3, "A"), (None, "a"), (None, "b"), (None, "b")], "doc_id long, text string")
    rows = exact_dedup.equal_texts(frame).collect()
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in rows) == [
        (0, 0, 2, False), (0, 0, 2, True), (0, 3, 3, False), (3, 3, 3, False), (3, 3, 3, True)]


def climb(nodes):
    """The root over (digest, members) nodes, and each member's siblings from the bottom up."""
    proofs = defaultdict(list)
    while len(nodes) > 1:
        above = []
        for i in range(0, len(nodes), 3):
            run = nodes[i:i + 3]
            for j, (_, members) in enumerate(run):
                for m in members:
                    proofs[m].append(([d for d, _ in run[:j]], [d for d, _ in run[j + 1:]]))
            above.append((sha(*(d for d, _ in run)), [m for _, members in run for m in members]))
        nodes = above
    return nodes[0][0], proofs


def leaf(*values):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def manifest(docs):
    """(doc_id, leaf, subroot, root, proof, folded root, verified) of all documents (doc_id, source, lang, n_chars, text)."""
    groups = defaultdict(list)
    for doc in docs:
        groups[doc[1]].append(doc)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: climb([(leaf(*doc), [doc[0]]) for doc in sorted(groups[g])]) for g in names}
    root, upper = climb([(trees[g][0], [g]) for g in names])
    rows = set()
    for doc in docs:
        path = trees[doc[1]][1][doc[0]] + upper[doc[1]]
        node = leaf(*doc[:4], doc[4].replace("\n", "") if doc[4] is not None and zlib.crc32(str(doc[0]).encode()) % 2 == 0 else doc[4])
        for left, right in path:
            node = sha(*left, node, *right)
        rows.add((doc[0], leaf(*doc), trees[doc[1]][0], root, sha(*(d for left, right in path for d in left + right)), node, node == root))
    return rows


@pytest.mark.parametrize("levels", [6, 1, 2])
def test_manifest_equals_a_plain_tree(spark, tmp_path, monkeypatch, levels):
    monkeypatch.setattr(merkle_manifest, "BLOCK_LEVELS", levels)
    rng = random.Random(levels)
    sizes = {None: 4, "": 1, "a": 28, "B": 2, "é": 3, "src": 9, "z": 10}
    keys = rng.sample(range(1000), sum(sizes.values()))
    docs = [(keys.pop(), g, rng.choice([None, "en"]), rng.choice([None, 5]), rng.choice([None, "", "a\nb\n", "é", "x\n"])) for g, n in sizes.items() for _ in range(n)]
    schema = "doc_id long, source string, lang string, n_chars long, text string"
    spark.createDataFrame(docs, schema).write.parquet(f"{tmp_path}/documents.parquet")
    assert {tuple(r) for r in queries.document_manifest(spark, str(tmp_path)).collect()} == manifest(docs)


def test_manifest_of_few_rows(spark, tmp_path):
    schema = "doc_id long, source string, lang string, n_chars long, text string"
    for name, docs in (("none", []), ("one", [(1, "a", "en", 1, "x\n" * 100_000)])):
        spark.createDataFrame(docs, schema).write.parquet(f"{tmp_path}/{name}/documents.parquet")
        assert {tuple(r) for r in queries.document_manifest(spark, f"{tmp_path}/{name}").collect()} == (manifest(docs) if docs else set())
    repeated = spark.createDataFrame([(None, None, "0" * 64), (2, "a", "1" * 64), (2, "a", "1" * 64), (2, "a", "2" * 64)], "doc_id long, source string, leaf string")
    rows = merkle_manifest.add_proofs(repeated).withColumn("found", merkle_manifest.fold(F.col("leaf"), F.col("path"))).collect()
    assert len(rows) == 4 and all(r.found == r.root for r in rows)
