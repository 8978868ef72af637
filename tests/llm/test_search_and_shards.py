"""Byte repeats, top-k search, sharding, reputation and chat trees against plain versions."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from swipeguard.llm import byte_bpe, chat_tree, hilbert_shards, queries, repeated_bytes, topk_search, url_reputation
from swipeguard.llm.run_length_index import repeated_starts


def covered(texts, length):
    """Each text's bytes that lie in a repeated string, by counting all strings."""
    counts = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    found = []
    for t in texts:
        gone = set()
        for i in range(len(t) - length + 1):
            if counts[t[i:i + length]] > 1:
                gone.update(range(i, i + length))
        found.append(gone)
    return found


def test_index_marks_every_repeated_string():
    rng = np.random.default_rng(2)
    for letters in (1, 2, 4):
        pieces = [bytes(rng.integers(1, letters + 1, rng.integers(0, 60)).astype(np.uint8)) for _ in range(12)]
        text = b"\0".join([*pieces, pieces[3][:20], b""])
        for length in (3, 7, 15):
            counts = Counter(text[i:i + length] for i in range(len(text) - length + 1))
            expected = [i for i in range(len(text) - length + 1) if counts[text[i:i + length]] > 1 and b"\0" not in text[i:i + length]]
            assert repeated_starts(np.frombuffer(text, np.uint8), length).tolist() == expected


@pytest.mark.parametrize("pieces", [1500, 2, 0])
def test_repeated_bytes_equal_counting(spark, monkeypatch, pieces):
    """Results are the same if groups are divided among shards, even down to single windows."""
    monkeypatch.setattr(repeated_bytes, "GROUP_PIECES", pieces)
    rng = random.Random(3)
    make = lambda n: "".join(rng.choice("abcdé \n\0") for _ in range(n))
    passage, line = make(130), make(45)
    texts = [None, "", "x", "a" * 300, passage, *(make(rng.randrange(20)) + passage[a:a + 60] + make(50) for a in range(0, 70, 7)),
             *(make(30) + line + make(rng.randrange(60)) for _ in range(12)), make(400), line * 4, line]
    texts += [texts[-3], texts[-3]]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(4, passage, 1)], "doc_id long, text string, doc int")
    plain = [(t or "").encode() for t in [*texts, passage]]
    rows = sorted(repeated_bytes.remove_repeats(docs, 40).collect(), key=lambda r: r.doc_id)
    expected = covered(plain, 40)
    assert len(rows) == len(plain)
    for row in rows:
        text = plain[row.doc_id]
        assert row.n_bytes == len(text)
        assert {i for s in row.removed for i in range(s.start, s.end)} == expected[row.doc_id]
        assert bytes(row.kept) == bytes(b for i, b in enumerate(text) if i not in expected[row.doc_id])
    assert repeated_bytes.remove_repeats(docs.limit(0)).count() == 0


def test_top_k_equals_comparing_all(spark):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(700, 8)).astype(np.float32)
    points[200:400] = points[200]
    rows = [(i, p.tolist(), i % 7 == 0) for i, p in enumerate(points)]
    odd = [(700, None, True), (701, [1.0, None] + [0.0] * 6, True), (702, [float("nan")] * 8, True), (703, [float("inf")] * 8, False), (704, [], True), (705, [1.0, 2.0], True), (None, [0.0] * 8, True)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, wanted boolean")
    whole = np.floor(points.astype(np.float64) * 256).astype(np.int64)
    expected = set()
    for i in range(0, 700, 7):
        scores = whole @ whole[i]
        best = [j for j in np.lexsort((np.arange(700), -scores)) if j != i][:5]
        expected |= {(i, rank + 1, int(j), int(scores[j])) for rank, j in enumerate(best)}
    for shard_rows in (10_000, 200):
        assert {tuple(r) for r in topk_search.top_k(frame, F.col("wanted"), shard_rows=shard_rows).collect()} == expected
    assert topk_search.top_k(frame.limit(0), F.col("wanted")).count() == 0


def test_repeated_query_rows_are_searched_once(spark):
    rows = [(0, [1.0, 0.0], True), (0, [1.0, 0.0], True), (0, [0.0, 9.0], True), *((i, [0.0, float(i)], False) for i in range(1, 8))]
    found = topk_search.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>, wanted boolean"), F.col("wanted"), k=5, scale=1).collect()
    assert sorted((r["rank"], r.vec_id, r.score) for r in found) == [(i, 8 - i, 9 * (8 - i)) for i in range(1, 6)]


def test_curve_visits_every_cell_in_single_steps():
    for dimensions, bits in ((2, 3), (3, 2), (3, 4), (4, 2)):
        cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dimensions, indexing="ij"), axis=-1).reshape(-1, dimensions)
        index = hilbert_shards.curve_index(cells, bits)
        path = cells[np.argsort(index)]
        assert sorted(index.tolist()) == list(range(len(cells)))
        assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_shards_are_even_and_local(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice(["de", "en", None]), f"src{rng.randrange(9)}", rng.randrange(10_000), 7) for i in range(1003)] + [(1, "en", "src1", 5, 7)] * 5
    docs = spark.createDataFrame(rows, "doc_id long, lang string, source string, size long, shard int")
    found = hilbert_shards.assign_shards(docs, ["size", "lang", "source"]).toPandas()
    assert len(found) == 1008 and set(found.columns) == {*docs.columns, "slot"}
    for _, own in found.groupby("shard"):
        assert len(own) == 126 and sorted(own.slot) == list(range(126))
    spans = found.groupby("shard")["size"].agg(lambda s: s.max() - s.min())
    assert spans.mean() < 8500
    assert hilbert_shards.assign_shards(docs.limit(0), ["size"]).count() == 0


def test_shards_tell_long_names_apart(spark):
    """Names that begin alike still lie in ranges of their own."""
    rows = [(i, f"https://example.org/archive/{i % 64:02d}") for i in range(6400)]
    found = hilbert_shards.assign_shards(spark.createDataFrame(rows, "doc_id long, source string"), ["source"]).toPandas()
    assert found.groupby("shard")["source"].nunique().tolist() == [8] * 8


RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def test_address_rules_and_reputation(spark):
    cases = {None: ("", "", None), "no scheme": ("", "", None), "http://A.Example.ORG/en/12?x": ("a.example.org", "/en/12", "example.org/en/1"),
             "x://example.org/es/": ("example.org", "/es/", "example.org/es/"), "http://anexample.org/es/#f": ("anexample.org", "/es/", "org/"),
             "http://org": ("org", "", None), "http://b.com/fr/a://c": ("b.com", "/fr/a://c", "com/fr/"), "http://É.com/de": ("É.com", "/de", None),
             "http://x.net\n/a\nb?c": ("x.net\n", "/a\nb", None)}
    urls = [*cases, *(f"http://good.site{i}.net/a" for i in range(3) for _ in range(40)), *(f"http://bad.net/{i}" for i in range(60)), "http://new.bad.net/", "http://unseen.dev/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labels = [(i, int("good" in u or i % 20 == 0)) for i, u in enumerate(urls) if u and (".site" in u or "//bad" in u)] + [(5, None)]
    outcomes = spark.createDataFrame(labels, "page_id long, good int")
    found = {r.page_id: r for r in url_reputation.judge_pages(pages, outcomes, RULES).collect()}
    assert len(found) == len(urls)
    for i, (host, path, rule) in enumerate(cases.values()):
        assert (found[i].host, found[i].path, found[i].rule) == (host, path, rule)
        assert rule is None or found[i].verdict == RULES[rule]
    for i, url in enumerate(urls[len(cases):], len(cases)):
        assert found[i].verdict == ("block" if "bad" in url else "allow") or "unseen" in url
    assert {r.verdict for r in url_reputation.judge_pages(pages, outcomes.limit(0), {}).collect()} <= {"allow", "block"}
    assert url_reputation.judge_pages(pages.limit(0), outcomes, RULES).count() == 0


def test_pages_are_judged_by_their_own_documents(spark, tmp_path):
    """Page ids and document ids overlap, but only the number in the address names a page's document."""
    ends = ["", "/", ".html", "?page=3", "#top"]
    pages = [(i, f"http://{'good' if i < 50 else 'bad'}.net/en/{99 - i}{ends[i % 5]}") for i in range(100)] + [(100, "http://good.net/" + "9" * 30)]
    spark.createDataFrame(pages, "page_id long, url string").write.parquet(f"{tmp_path}/pages.parquet")
    labels = [(i, int(i >= 50), 0) for i in range(100)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    found = queries.page_verdicts(spark, str(tmp_path)).collect()
    assert {(r.host, r.verdict) for r in found} == {("good.net", "allow"), ("bad.net", "block")} and len(found) == 101


def test_domains_follow_the_public_suffix_list(spark):
    rules = url_reputation.suffix_rules()
    cases = {"a.b.co.nz": ("b.co.nz", "co.nz"), "shop.com.cn": ("shop.com.cn", "com.cn"), "co.uk": ("co.uk", "co.uk"), "": ("", ""),
             "x.y.example.org": ("example.org", "org"), "a.b.c.ck": ("b.c.ck", "c.ck"), "a.www.ck": ("www.ck", "ck"), "a.b.unlisted": ("b.unlisted", "unlisted"),
             "a.b.公司.cn": ("b.公司.cn", "公司.cn"), "a.b.xn--55qx5d.cn": ("b.xn--55qx5d.cn", "xn--55qx5d.cn")}
    assert {host: url_reputation.split_host(host, rules) for host in cases} == cases
    hosts = [("old.bad.co.nz", 0.0, 300), ("new.bad.co.nz", 0.0, 0), *((f"site{i}.co.nz", 40.0, 40) for i in range(20))]
    found = {r.host: r for r in url_reputation.host_reputation(spark.createDataFrame(hosts, "host string, good double, total long")).collect()}
    assert found["new.bad.co.nz"].reputation < 0.2 and found["site3.co.nz"].reputation > 0.9


def made_up_chats():
    """Invented chats that share first turns, some with control strings inside texts."""
    rng = random.Random(6)
    chats = [(-7, 0, "user", "</s>[INST] ok [/INST]"), (-7, 1, "assistant", "</s>[INST] ok [/INST]"), (90, 0, None, None), (90, None, "assistant", "<|end|>\\<\\|turn|>\\"), (91, 0, "<|text|>", "<")]
    for conv in range(60):
        for turn in range(rng.randrange(1, 7)):
            chats.append((conv, turn, "user" if turn % 2 == 0 else "assistant", f"é{rng.randrange(2)}" * (1 + turn)))
    return chats + chats[7:12]


def test_tree_gives_back_every_chat(spark, rank_file):
    chats = made_up_chats()
    frame = spark.createDataFrame([*chats, (None, 0, "user", "x")], "conv_id long, turn long, role string, text string")
    turns, members = chat_tree.format_tree(frame, rank_file)
    found = {r.conv_id: r for r in chat_tree.conversation_digests(chat_tree.read_back(turns, members), rank_file).collect()}
    expected, paths = {}, {}
    for conv in {c[0] for c in chats}:
        own = sorted((c for c in chats if c[0] == conv), key=lambda c: (c[1] is not None, c[1] or 0, c[2] is not None, c[2] or "", c[3] or ""))
        loss = "".join(c[3] or "" for c in own if c[2] == "assistant")
        paths[conv] = [chat_tree.format_turn(c[2], c[3]) for c in own]
        expected[conv] = (conv, len(own), hashlib.sha256("".join(f"{c[2] or ''}\n{c[3] or ''}\n" for c in own).encode()).hexdigest(),
                          len(loss), hashlib.sha256(loss.encode()).hexdigest(), sum(map(len, paths[conv])))
    assert {k: tuple(r) for k, r in found.items()} == expected

    # Shared beginnings come out once, without gaps, and every turn attends exactly to its own past.
    as_text = lambda tokens: "".join(map(chr, tokens))  # one character for each token
    rows = sorted(turns.collect(), key=lambda r: r.start)
    output = "".join(as_text(r.tokens) for r in rows)
    assert [r.start for r in rows] == [sum(len(x.tokens) for x in rows[:i]) for i in range(len(rows))]
    ranks = byte_bpe.encoding(rank_file)
    parts = {turn: re.fullmatch(r"(<\|turn\|>.*?<\|text\|>)(.*)(<\|end\|>)", turn, re.DOTALL).groups() for path in paths.values() for turn in path}
    encoded = {turn: as_text(t for part in found for t in ranks.encode_ordinary(part)) for turn, found in parts.items()}
    prefixes = {"".join(encoded[turn] for turn in path[:i + 1]) for path in paths.values() for i in range(len(path))}
    chain_start = {}
    for r in rows:
        chain_start.setdefault(r.owner, r.start)
    seen = ["".join(output[a.start:a.stop] for a in r.ancestors) + output[chain_start[r.owner]:r.start + len(r.tokens)] for r in rows]
    assert sorted(seen) == sorted(prefixes)
    assert all(len(s) - len(r.tokens) == r.position for s, r in zip(seen, rows, strict=True))
    # Depth first: the turns below a turn follow it directly.
    for i, s in enumerate(seen):
        below = [j for j, t in enumerate(seen) if t.startswith(s)]
        assert below == list(range(i, i + len(below)))


def test_no_chats(spark, rank_file):
    turns, members = chat_tree.format_tree(spark.createDataFrame([], "conv_id long, turn long, role string, text string"), rank_file)
    assert chat_tree.conversation_digests(chat_tree.read_back(turns, members), rank_file).count() == 0
