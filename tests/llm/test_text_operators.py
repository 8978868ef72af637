"""Tokens, benchmark leaks, repeated passages and languages against plain versions, over odd rows."""

import random
import re

import numpy as np

from swipeguard.llm import byte_bpe, chunk_dedup, decontaminate, language_id
from swipeguard.llm.fm_index import FMIndex

SCHEMA = "doc_id long, text string, n_words int, removed string, score int"


def frame(spark, texts):
    """Documents with extra columns whose names clash with new ones."""
    return spark.createDataFrame([(i, t, 1, "x", 2) for i, t in enumerate(texts)], SCHEMA)


def words_of(rng, n, vocabulary=400):
    return " ".join(f"{rng.choice(['Na', 'é', 'x', 'le'])}{rng.randrange(vocabulary)}" for _ in range(n))


def test_token_ids_equal_whole_text_encoding(spark, rank_file):
    rng = random.Random(2)
    odd = [None, "", " ", "\n\n a  b\t", "it's we'll 's", "<|endoftext|>", "日本語 テキスト", "a b c", "🙂" * 50, "x" * 3000, "12 345  6"]
    long = "".join(rng.choice(["word", " ", "  ", "\n", "'s", "é", "7", "!", " a", "日"]) for _ in range(90_000))
    texts = [*odd, long, long[1:]]
    ids = byte_bpe.add_token_ids(frame(spark, texts), rank_file)
    rows = sorted(byte_bpe.add_decoded_bytes(ids, rank_file).collect(), key=lambda r: r.doc_id)
    encoding = byte_bpe.encoding(rank_file)
    for text, row in zip(texts, rows, strict=True):
        assert row.token_ids == encoding.encode_ordinary(text or "")
        assert bytes(row.decoded) == (text or "").encode()
    for size in (1, 7, 50):
        pieces = list(byte_bpe.safe_pieces(long[:5000], size))
        assert "".join(pieces) == long[:5000] and len(pieces) > 9
        assert [i for p in pieces for i in encoding.encode_ordinary(p)] == encoding.encode_ordinary(long[:5000])


def test_very_long_white_space_is_encoded(spark, rank_file):
    """The short runs' ids come from the whole pattern, so the long ones must have the same ends around more of the same middle."""
    encoding = byte_bpe.encoding(rank_file)
    for blank in (" ", "\n", "\u3000"):
        for before, after in (("", ""), ("a b", ""), ("", "c d"), ("a.", "\x1cd"), ("a", "!")):
            text = before + blank * 100_000 + after
            assert byte_bpe.encode(encoding, text) == encoding.encode_ordinary(text)
    texts = [f"a{' ' * 3_000_000}b", "\n" * 3_000_000]
    ids = byte_bpe.add_token_ids(frame(spark, texts), rank_file)
    rows = sorted(byte_bpe.add_decoded_bytes(ids, rank_file).collect(), key=lambda r: r.doc_id)
    assert [bytes(r.decoded).decode() for r in rows] == texts


def plain_leaks(text, items, width):
    find = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, hit, found = find(text), set(), set()
    for item, item_text in items:
        own = find(item_text)
        for i in range(max(1, len(own) - width + 1) if own else 0):
            window = own[i:i + width]
            for j in range(len(words) - len(window) + 1):
                if words[j:j + len(window)] == window:
                    hit.update(range(j, j + len(window)))
                    found.add(str(item))
    return len(words), sorted(hit), sorted(found - {"None"})


def test_leaks_equal_plain_search(spark):
    rng = random.Random(4)
    items = [(i, words_of(rng, n, 40)) for i, n in enumerate([25, 12, 10, 9, 3, 1, 11, 30])] + [(8, None), (9, "!?"), (10, None), (None, "Only here"), (7, "second seven")]
    parts = [t for _, t in items if t]
    texts = [None, "", "--", "second seven", "only, HERE"]
    for _ in range(60):
        chosen = [words_of(rng, rng.randrange(30), 40)]
        for _ in range(rng.randrange(3)):
            own = rng.choice(parts).split(" ")
            a = rng.randrange(len(own))
            chosen += [rng.choice([" ", "\n-- "]).join(own[a:a + rng.randrange(5, 31)]).upper().replace("É", "é"), words_of(rng, rng.randrange(4), 40)]
        texts.append(", ".join(chosen))
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    docs = frame(spark, texts)
    expected = [plain_leaks(t, items, 10) for t in texts]
    assert sum(bool(hit) for _, hit, _ in expected) > 20
    rows = sorted(decontaminate.add_leaks(docs, benchmark).collect(), key=lambda r: r.doc_id)
    assert [(r.n_words, r.leaked_words, r.leaked_items) for r in rows] == expected
    cleaned = decontaminate.remove_leaks(docs, benchmark)
    assert cleaned.columns == docs.columns
    for row, (n, hit, _) in zip(sorted(cleaned.collect(), key=lambda r: r.doc_id), expected, strict=True):
        assert plain_leaks(row.text, [], 10)[0] == n - len(hit) or hit
        assert hit or row.text == texts[row.doc_id]
    nothing = decontaminate.add_leaks(docs, benchmark.limit(0)).collect()
    assert all(r.leaked_words == [] and r.leaked_items == [] for r in nothing)


def test_benchmark_in_several_blocks(spark, monkeypatch):
    whole = decontaminate.phrase_blocks
    monkeypatch.setattr(decontaminate, "phrase_blocks", lambda b, w: whole(b, w, block_bytes=10))
    items = [(1, "a b c d e f g h i j k"), (2, "b c d e f g h i j k l"), (3, "z")]
    row = decontaminate.add_leaks(frame(spark, ["- a b c d e f g h i j k l z y"]), spark.createDataFrame(items, "item_id int, text string")).first()
    assert (row.leaked_words, row.leaked_items) == (list(range(13)), ["1", "2", "3"])


def test_removal_does_not_depend_on_blocks(spark, monkeypatch):
    """Two items share a context; the second one's short question goes with it."""
    context = "a b c d e f g h i j k l"
    benchmark = spark.createDataFrame([(1, f"{context} who was it"), (2, f"{context} where is that")], "item_id int, text string")
    docs = frame(spark, [f"before {context} where is that after", "other"])
    whole = decontaminate.phrase_blocks
    for size in (10, 1 << 20):
        monkeypatch.setattr(decontaminate, "phrase_blocks", lambda b, w, size=size: whole(b.coalesce(1), w, block_bytes=size))
        assert sorted(r.text for r in decontaminate.remove_leaks(docs, benchmark).collect()) == ["before  after", "other"]


def test_index_finds_every_occurrence():
    rng = np.random.default_rng(8)
    for _ in range(20):
        values = np.append(rng.integers(0, 4, 200), 0)
        patterns = rng.integers(1, 5, (30, 4))
        lengths = rng.integers(1, 5, 30)
        index = FMIndex(values)
        first, last = index.search(patterns, lengths)
        for p, n, a, b in zip(patterns.tolist(), lengths.tolist(), first, last, strict=True):
            assert sorted(index.locate(np.arange(a, b)).tolist()) == [i for i in range(len(values) - n + 1) if values[i:i + n].tolist() == p[:n]]


def test_repeated_passages_go_wherever_they_lie(spark):
    rng = random.Random(6)
    passage, line = words_of(rng, 80, 9000), words_of(rng, 30, 9000)
    clean = [words_of(rng, 120, 9000) for _ in range(20)]
    texts = [None, "", "short", *clean, f"{clean[3]} {passage}", f"é {passage} {clean[0][:50]}", words_of(rng, 37, 9000) + passage, clean[5],
             " ".join([line] * 9), "aaaa" * 5000]
    docs = frame(spark, texts)
    found = chunk_dedup.drop_repeated_passages(docs)
    assert set(found.columns) == set(docs.columns)
    rows = {r.doc_id: r for r in found.collect()}
    assert all(rows[i].text == t for i, t in enumerate(texts[:23]))
    probe = passage[150:-150]
    assert [i for i, r in rows.items() if r.text and probe in r.text] == [23]
    assert len(rows[26].text) < 5 and len(rows[27].text) < 3 * len(line)
    for i, row in rows.items():
        data = (texts[i] or "").encode()
        for span in reversed(row.removed):
            data = data[:span.start] + data[span.end:]
        assert data.decode() == (row.text or "")
    assert chunk_dedup.drop_repeated_passages(docs.limit(0)).count() == 0


def test_short_passages_go_in_any_surroundings(spark):
    """Passages of 51 words, just over 300 bytes, each in two documents that share nothing else."""
    rng = random.Random(12)
    word = lambda: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=5))
    some = lambda n: " ".join(word() for _ in range(n))
    passages = [some(51) for _ in range(400)]
    docs = frame(spark, [f"{some(20)} {p} {some(20)}" for p in passages * 2])
    rows = {r.doc_id: r for r in chunk_dedup.drop_repeated_passages(docs).collect()}
    gone = [sum(s.end - s.start for s in rows[i].removed) for i in range(800)]
    assert not any(gone[:400]) and all(gone[400:])
    assert sum(gone) > 0.75 * sum(map(len, passages))


def test_chunks_do_not_depend_on_their_neighbours():
    rng = np.random.default_rng(9)
    data = rng.integers(32, 127, 20_000).astype(np.uint8)
    ends = set(chunk_dedup.chunk_ends(data, np.array([0, 20_000])).tolist())
    bounds = np.array([0, 0, 7, 7, 5007, 20_007])
    shifted = set((chunk_dedup.chunk_ends(np.concatenate([data[:7], data]), bounds) - 7).tolist())
    assert len(ends ^ shifted) < 12 and len(ends) > 150


def test_languages_of_held_out_texts(spark):
    """Texts made up from the letters of three invented languages."""
    rng = random.Random(7)
    syllables = {"aa": ["ka", "mo", "ti"], "bb": ["sch", "ung", "ei"], "cc": ["é", "oir", "eau"]}
    make = lambda name: " ".join("".join(rng.choices(syllables[name], k=3)) for _ in range(rng.randrange(2, 60)))
    train = [(make(name), name) for name in syllables for _ in range(50)] + [(None, "aa"), ("x", None), ("", "bb")]
    model = language_id.fit(spark.createDataFrame(train, "text string, lang string"), sample=40)
    held = [(i, make(name), name) for i, name in enumerate([*syllables] * 30)]
    rows = {r.doc_id: r for r in language_id.add_language(frame(spark, [t for _, t, _ in held]), model).collect()}
    assert sum(rows[i].lang_pred == name for i, _, name in held) >= 88
    assert all(0 < r.score <= 1 and not r.rejected for r in rows.values())
    odd = language_id.add_language(frame(spark, [None, "", "12 !?", "—", "Ж", "ka" * 100_000]), model).collect()
    assert [r.lang_pred == "und" for r in sorted(odd, key=lambda r: r.doc_id)] == [True, True, True, True, False, False]
    assert odd[0].rejected and odd[0].score == 0
    empty = language_id.fit(spark.createDataFrame([], "text string, lang string"))
    assert {r.lang_pred for r in language_id.add_language(frame(spark, ["ka", None]), empty).collect()} == {"und"}


def test_texts_of_an_unlearned_language_are_rejected(spark, sf_mid):
    """One language of the tables is left out of the training texts; random letters are no language either."""
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet").select("doc_id", "text", "lang")
    model = language_id.fit(docs.filter("lang <> 'es' and doc_id % 2 = 0"))
    found = language_id.add_language(docs.filter("lang = 'es' or doc_id % 2 = 1"), model).toPandas()
    unseen = found.lang == "es"
    assert found.rejected[unseen].mean() > 0.9 and found.rejected[~unseen].mean() < 0.01
    rng = random.Random(3)
    noise = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz     ", k=n)) for n in (400, 2000, 9000)]
    assert all(r.rejected for r in language_id.add_language(frame(spark, noise), model).collect())


def test_copies_do_not_crowd_out_a_language(spark):
    """Made-up texts: one language is nearly all copies, and many languages have a single text."""
    rows = [(f"kamo{'ti' * i}", "aa") for i in range(3) for _ in range(400)] + [("sch", "bb")] * 1000 + [("ung" * i, "bb") for i in range(1, 5)]
    rows += [(f"word{i}", f"l{i}") for i in range(1100)]
    model = language_id.fit(spark.createDataFrame(rows, "text string, lang string"), sample=5, clusters=5)
    assert model.languages.count("aa") == 3 and model.languages.count("bb") == 5
    assert len(set(model.languages)) == 1102
