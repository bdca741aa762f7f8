"""Scoring, languages, tokens, fingerprints, repeated lines and strings, near copies and mixing on small made-up texts."""

import collections
import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from ledgerlens.llm import bpe, language, lines, merkle, mixing, near, quality, substrings

# Made-up texts: null, empty, blank, not Latin, repeated and long ones.
ODD = [None, "", " \n ", "a", "中文 текст", "it's we'll  'x' 12½\t\n!!", "same words again and again", "same words again and again", "y" * 5000 + " z"]
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def table(spark, texts, **columns):
    names = ["doc_id", "text", *columns]
    kinds = {"lang": "string", "source": "string", "key": "long", "a": "string", "lines": "string"}
    schema = "doc_id long, text string" + "".join(f", {c} {kinds[c]}" for c in columns)
    return spark.createDataFrame([(i, t, *(v[i] for v in columns.values())) for i, t in enumerate(texts)], schema).select(*names)


def prose(rng, n):
    return " ".join("".join(rng.choices(["ka", "lo", "mi", "re", "su", "ta"], k=rng.randint(1, 4))) for _ in range(n))


def test_tokens_equal_tiktoken_and_decode(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    expected = tiktoken.Encoding("t", pat_str=PATTERN, mergeable_ranks=bpe.read_ranks(path), special_tokens={})
    rng = random.Random(4)
    marks = ["'", "s", "t", "re", "ll", " ", "  ", "\n", "1", "é", "!", "中"]
    # Two words that hashes of a common kind don't tell apart.
    turns = "".join("ab"[i.bit_count() % 2] for i in range(1024))
    texts = ODD + [f"{turns} {turns.translate({97: 98, 98: 97})}"] + ["".join(rng.choices(marks, k=12)) for _ in range(500)]
    df = table(spark, texts, key=list(range(len(texts))))
    rows = bpe.decode(bpe.encode(df, path), path).collect()
    for r in rows:
        assert np.frombuffer(r["ids"], "<u4").tolist() == expected.encode_ordinary(r["text"] or "")
        assert bytes(r["decoded"]).decode() == (r["text"] or "") and r["key"] == r["doc_id"]
    assert bpe.encode(df.limit(0), path).count() == 0


def test_quality_ranks_unseen_texts(spark):
    rng = random.Random(1)
    texts = [prose(rng, 60) + "." if i % 3 else prose(rng, 30).upper() + "!!" * 9 for i in range(120)] + ODD
    df = table(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(60)] + [(None, 1), (61, None)], "doc_id long, quality int")
    ranking = quality.fit(df, labels)
    scores = {r["doc_id"]: r["score"] for r in quality.score(df, ranking).collect()}
    assert len(scores) == len(texts) and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[i] >= quality.ACCEPT) == (i % 3 > 0) for i in range(60, 120))
    assert quality.keep_good(df, quality.fit(df, labels.limit(0))).count() == len(texts)


def test_quality_learns_from_all_labels_and_pairs(spark):
    """Against the loss of every pair written out; a single weight leaves one number to find."""
    rng = np.random.default_rng(5)
    good = rng.integers(0, 2, 300)
    x = rng.normal(0.4 + 0.2 * good, 0.2)
    rows = spark.createDataFrame([([float(v)], int(g)) for v, g in zip(x, good)], "properties array<double>, good int")
    found = quality.learn_ranking(rows)
    gap = (x[good == 1][:, None] - x[good == 0][None, :]).ravel()
    slope = (gap / (1 + np.exp(gap * found.weights[0]))).mean() - 1e-4 * found.weights[0]
    assert found.weights[0] > 1 and abs(slope) < 1e-4
    assert found.cut == pytest.approx(np.quantile(x * found.weights[0], (good == 0).mean()))


def test_languages_of_mixed_text(spark):
    rng = random.Random(2)
    word = {"x": lambda: "".join(rng.choices("abcde", k=5)), "y": lambda: "".join(rng.choices("fghij", k=5)), "z": lambda: "".join(rng.choices("абвгд", k=5))}
    text = lambda lang, n: " ".join(word[lang]() for _ in range(n))
    known = [(lang, text(lang, 50)) for lang in word for _ in range(20)]
    model = language.learn(table(spark, [t for _, t in known] + [None], lang=[lang for lang, _ in known] + ["x"]))
    mixed = [text("x", 30) + " " + text("y", 10), text("z", 9), None, "12 !", ""]
    rows = sorted(language.identify(table(spark, mixed), model).collect())
    assert [r["lang_pred"] for r in rows] == ["x", "z", "und", "und", "und"]
    assert [(s["lang"], s["start"], s["end"]) for s in rows[0]["spans"]] == [("x", 0, 179), ("y", 180, 239)]
    assert rows[0]["score"] == pytest.approx(0.75) and rows[2]["spans"] == []


def test_fingerprints(spark):
    texts = ["one.\ntwo.\n\nthree.", "one.\ntwo.\n\nthree!", None, "", "one.\ntwo.\nthree."]
    tree = merkle.tree(F.col("text"))
    rows = table(spark, texts).select("doc_id", tree.alias("t"), merkle.root(tree).alias("root")).collect()
    roots = [r["root"] for r in sorted(rows)]
    assert roots[2] == roots[3] and len(set(roots)) == 4
    pair = spark.createDataFrame([(texts[0], texts[1])], "a string, b string")
    found = pair.select(merkle.differing_paragraphs(merkle.tree(F.col("a")), merkle.tree(F.col("b"))).alias("d"), merkle.likeness(merkle.pieces(F.col("a")), merkle.pieces(F.col("b"))).alias("l")).first()
    assert [tuple(x) for x in found["d"]] == [(1, 0)] and 0 < found["l"] < 1
    ids = table(spark, ["x"] * 50).select((F.col("doc_id") * 7).alias("doc_id"))
    assert {r["doc_id"]: r["next"] for r in merkle.successors(ids, "doc_id").collect()} == {7 * i: 7 * ((i - 1) % 50) for i in range(50)}


def test_repeated_lines_go_but_the_first(spark):
    texts = ["a\nb\nc\nd", "x\nb\nc\nd\ny", "a\nb", None, "", "\n\n\n\n", "a\nb\nc\na\nb\nc"]
    df = table(spark, texts, lines=["kept"] * len(texts))
    rows = lines.drop_repeated_lines(df.union(df.where("doc_id = 0")), removed="gone").collect()
    assert sorted((r["doc_id"], r["text"] or "", r["gone"]) for r in rows) == [(0, texts[0], 0), (0, texts[0], 0), (1, "x\ny", 3), (2, "a\nb", 0), (3, "", 0), (4, "", 0), (5, texts[5], 0), (6, "", 6)]
    assert {r["lines"] for r in rows} == {"kept"}


def test_copies_of_short_texts_go(spark):
    texts = ["one line", "a\nb", "one line", "a\n\nb\n", "a\nc", "x\none line\ny", "a\nb"]
    rows = lines.drop_repeated_lines(table(spark, texts), removed="gone").collect()
    assert sorted((r["doc_id"], r["text"], r["gone"]) for r in rows) == [(0, "one line", 0), (1, "a\nb", 0), (2, "", 1), (3, "", 4), (4, "a\nc", 0), (5, texts[5], 0), (6, "", 2)]


def test_repeated_strings_equal_brute_force(spark):
    rng = random.Random(5)
    passage = prose(rng, 90)
    texts = [prose(rng, 40) + passage[rng.randint(0, 90) :] + prose(rng, 60) for _ in range(12)] + ["é" * 300, "ab" * 400, passage, *ODD]
    raw = [(t or "").encode() for t in texts]
    seen = collections.Counter(t[k : k + 200] for t in raw for k in range(len(t) - 199))
    for r in substrings.remove_repeats(table(spark, texts)).collect():
        text = raw[r["doc_id"]]
        gone = {b for k in range(len(text) - 199) if seen[text[k : k + 200]] > 1 for b in range(k, k + 200)}
        assert bytes(r["kept"]) == bytes(b for k, b in enumerate(text) if k not in gone)
        assert {b for s in r["spans"] for b in range(s["start"], s["end"])} == gone


def test_near_copies_share_a_class(spark):
    rng = random.Random(6)
    texts = ODD + [prose(rng, 300) for _ in range(20)]
    words = texts[-1].split()
    texts += [" ".join([*words[:k], "changed", *words[k + 1 :]]) for k in (20, 100, 250)] + [" ".join(words[:150]) + prose(rng, 150)]
    df = table(spark, texts, a=["x"] * len(texts))
    found = {r["doc_id"]: r["class_id"] for r in near.classes(df).collect()}
    last = len(ODD) + 19
    assert found == {i: {7: 6, last + 1: last, last + 2: last, last + 3: last}.get(i, i) for i in range(len(texts))}
    kept = near.keep_one(df.union(table(spark, ["no key"], a=["x"]).withColumn("doc_id", F.lit(None).cast("long"))))
    assert kept.columns == df.columns and kept.count() == len(texts) - 4 + 1
    assert near.classes(df.limit(0)).count() == 0


def edited(rng, words, share):
    """``words`` with single ones replaced until the runs of five words have a similarity just over ``share`` to the old ones."""
    words, runs = list(words), lambda w: {tuple(w[i : i + 5]) for i in range(len(w) - 4)}
    before = runs(words)
    while True:
        new = list(words)
        new[rng.randrange(len(new))] = f"edit{rng.random()}"
        after = runs(new)
        if len(before & after) / len(before | after) < share:
            return " ".join(words)
        words = new


def test_independent_edits_stay_with_their_original(spark):
    rng = random.Random(8)
    original = [f"w{rng.random()}" for _ in range(400)]
    texts = [edited(rng, original, 0.83) for _ in range(300)]
    texts[150] = " ".join(original)
    assert {r["class_id"] for r in near.classes(table(spark, texts)).collect()} == {0}


def test_pairs_just_over_the_threshold_are_linked(spark):
    rng = random.Random(10)
    originals = [[f"w{rng.random()}" for _ in range(400)] for _ in range(20)]
    texts = [" ".join(x) for x in originals] + [edited(rng, x, 0.8) for x in originals]
    assert {r["doc_id"]: r["class_id"] for r in near.classes(table(spark, texts)).collect()} == {i: i % 20 for i in range(40)}


def test_texts_between_the_ends_of_a_band_are_compared(spark, monkeypatch):
    monkeypatch.setattr(near, "BLOCK_TEXTS", 8)
    rng = random.Random(9)
    shared = [f"w{rng.random()}" for _ in range(300)]
    # Made-up groups: each has a tail of its own, so groups meet in bands but are too far apart to be linked.
    groups = [shared + [f"g{k} {rng.random()}" for _ in range(60)] for k in range(12)]
    texts = [edited(rng, groups[i % 12], 0.97) for i in range(60)]
    assert {r["doc_id"]: r["class_id"] for r in near.classes(table(spark, texts)).collect()} == {i: i % 12 for i in range(60)}


def test_links_join_a_long_chain(spark):
    pairs = [(i, i + 1) for i in range(200)] + [(500, 501), (7, 7)]
    roots = {r["node"]: r["root"] for r in near.connected(spark.createDataFrame(pairs, "u long, v long")).collect()}
    assert len({roots[i] for i in range(201)}) == 1 and roots[500] == roots[501] != roots[0]


def test_sources_meet_their_targets(spark):
    rng = random.Random(7)
    sources = [None if i % 10 == 9 else "ab"[i % 7 > 0] for i in range(600)]
    df = table(spark, [prose(rng, rng.randint(1, 30)) for _ in sources], source=sources)
    rows = mixing.mix(df).collect()
    for name in {"a", "b", None}:
        own = [r for r in rows if r["source"] == name]
        size = sum(r["size"] for r in own)
        assert own[0]["source_size"] == size and own[0]["target"] <= 3 * size
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 1
        # In order of their finish time, documents follow each other without a gap and only the last one is cut.
        upto = 0
        for r in sorted((r for r in own if r["size"]), key=lambda r: r["finish"]):
            upto += r["size"]
            assert r["finish"] / r["lap"] == pytest.approx(upto / size) and 0 <= r["copies"] * r["size"] - r["taken"] < r["size"]
        assert sum(r["copies"] * r["size"] > r["taken"] for r in own) <= 1
    assert sum({r["source"]: r["target"] for r in rows}.values()) == pytest.approx(sum(r["size"] for r in rows))
    mixed = mixing.mixed_documents(df.withColumn("n", F.length("text")), length="n").collect()
    assert len(mixed) == sum(r["copies"] for r in rows) and sum(len(r["text"].split()) for r in mixed) == sum(r["taken"] for r in rows)
    assert all(r["n"] == len(r["text"]) for r in mixed)
    long = table(spark, [" word" * 60_000, "a b", None], source=["a", "b", "b"])
    assert [r["text"] for r in long.select(mixing.first_words(F.col("text"), F.lit(50_000)).alias("text")).collect()] == [" word" * 50_000, "a b", None]
    laps = {r["doc_id"]: r["finish"] for r in rows if r["copies"] == 1}
    order = [laps[r["doc_id"]] for r in mixed if r["doc_id"] in laps]
    assert order == sorted(order)
    assert mixing.mix(table(spark, ODD, source=[None] * len(ODD))).count() == len(ODD)
