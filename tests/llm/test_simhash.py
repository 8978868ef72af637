"""SimHash fingerprints and groups against a plain pairwise version."""

import random
import re

import numpy as np
import xxhash

from swipeguard.llm.simhash import add_fingerprints, drop_near_duplicates, fingerprint_links, near, near_duplicates
from swipeguard.operators.components import smallest_reachable


def plain_fingerprint(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, radius):
    """Smallest key reachable for each (key, fingerprint), by comparing all pairs."""
    label = {k: k for k, _ in prints}
    changed = True
    while changed:
        changed = False
        for a, x in prints:
            for b, y in prints:
                if (x ^ y).bit_count() <= radius and label[b] < label[a]:
                    label[a] = label[b]
                    changed = True
    return label


def made_up_texts():
    rng = random.Random(5)
    words = [f"w{i}é" for i in range(50)]
    base = [" ".join(rng.choices(words, k=120)) for _ in range(12)]
    texts = [None, "", "  \n\t", "One", "one ", "TWO words", "a b c d", "a\nb\tc  d", "É é x y z"]
    for text in base:
        texts.append(text)
        for _ in range(3):
            parts = text.split()
            parts[rng.randrange(len(parts))] = "changed"
            texts.append("  ".join(parts))
    return texts + ["long " * 40000]


def test_groups_equal_pairwise_comparison(spark):
    rows = [(i * 3 % 101, t) for i, t in enumerate(made_up_texts())]
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in rows] + [(None, "a b c d", "x", 1)],
                                 "doc_id long, text string, fingerprint string, component_id int")
    got = {r.doc_id: r for r in near_duplicates(docs, width=4, radius=4).collect()}
    prints = [(k, plain_fingerprint(t, 4)) for k, t in rows]
    assert {k: r.fingerprint % 2**64 for k, r in got.items()} == dict(prints)
    expected = plain_components(prints, 4)
    assert {k: r.component_id for k, r in got.items()} == expected
    assert len(set(expected.values())) < len(expected) - 10
    kept = drop_near_duplicates(docs, width=4, radius=4)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected.values()))


def test_one_row_stays_of_each_group_whatever_the_keys(spark):
    rng = random.Random(8)
    a, b, c, d = (" ".join(f"w{rng.randrange(10**6)}" for _ in range(80)) for _ in range(4))
    rows = [(0, a), (1, a), (1, b), (2, a), (3, b), (None, a), (None, c), (None, c), (5, d), (5, d), (7, d)]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(0, a), (1, b), (None, c), (5, d)], key=str)


def test_large_buckets_are_compared_in_blocks(spark):
    rng = random.Random(1)
    centre = rng.getrandbits(63)
    prints = [(i, centre ^ sum(1 << b for b in rng.sample(range(63), rng.choice([0, 1, 2, 6, 9])))) for i in range(150)]
    prints = list({x: (k, x) for k, x in prints}.values())
    frame = spark.createDataFrame(prints, "node long, fingerprint long")
    for radius in (0, 1, 3, 4):
        expected = plain_components(prints, radius)
        for block_rows in (7, 5000):
            reached = {r.node: r.component for r in smallest_reachable(fingerprint_links(frame, radius, block_rows)).collect()}
            assert {k: reached.get(k, k) for k, _ in prints} == expected


def test_bit_sliced_distance():
    rng = np.random.default_rng(3)
    a = rng.integers(0, 2**64, 9, dtype=np.uint64)
    b = np.concatenate([a ^ np.uint64(7), a, a ^ np.uint64(2**63 + 9), rng.integers(0, 2**64, 100, dtype=np.uint64)])
    for radius in range(0, 12):
        expected = [[(int(x) ^ int(y)).bit_count() <= radius for y in b] for x in a]
        assert near(a, b, radius, np.ones((len(a), len(b)), bool)).tolist() == expected


def test_long_chain_and_empty_table(spark):
    chain = spark.range(300).selectExpr("id as src", "id + 1 as dst")
    assert {(r.component) for r in smallest_reachable(chain).collect()} == {0}
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(empty).count() == 0
    assert add_fingerprints(empty).columns == ["doc_id", "text", "fingerprint"]
