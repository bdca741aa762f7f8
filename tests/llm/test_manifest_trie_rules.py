"""Manifests, prefix tries and quality rules against plain restatements, on small made-up rows."""

import collections
import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import manifest, rules, trie

# Made-up texts: null, empty, blank, repeated lines and words, symbols, not Latin.
TEXTS = [None, "", " \n\t", "a", "a b c d e\na b c d e\n\nx", "a b\na b \na b", "ab " * 40, "中文 中文 *&* |x|", "one\r\ntwo\r\none\r\n", "w" * 5000 + " z"]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def top(digests):
    while len(digests) > 1:
        digests = [sha("".join(digests[i : i + 8])) for i in range(0, len(digests), 8)]
    return digests[0]


def test_manifest_roots_and_proofs(spark):
    rng = random.Random(5)
    sizes = {None: 1, "": 8, "de": 9, "en": 150, "é": 65, **{f"l{i}": 1 for i in range(9)}}
    rows = [(rng.randrange(10**6), lang, rng.choice(["x", "é", None])) for lang, n in sizes.items() for _ in range(n)]
    rows += [rows[0], rows[40], rows[40]]
    df = spark.createDataFrame(rows, "id long, lang string, text string").withColumn("path", F.lit("extra"))
    leaf = manifest.digest(F.col("id"), F.col("text"))
    proofs = manifest.prove(df, "id", "lang", leaf, keep={"size": F.length("text")})
    got = proofs.select("*", manifest.fold(F.col("leaf"), F.col("path")).alias("again"), manifest.fold(F.sha2("leaf", 256), F.col("path")).alias("forged")).collect()

    parts = collections.defaultdict(list)
    for i, lang, text in rows:
        parts[lang].append((i, sha(field(i) + field(text))))
    subroots = {lang: top([d for _, d in sorted(p)]) for lang, p in parts.items()}
    root = top([subroots[lang] for lang in sorted(parts, key=lambda x: (x is not None, (x or "").encode()))])
    assert sorted((r["id"], r["leaf"]) for r in got) == sorted(x for p in parts.values() for x in p)
    for r in got:
        assert (r["subroot"], r["root"], r["again"]) == (subroots[r["lang"]], root, root) and r["forged"] != root
    assert manifest.prove(df.limit(0), "id", "lang", leaf).count() == 0
    alone = manifest.prove(df.limit(1), "id", "lang", leaf).first()
    assert alone["leaf"] == alone["subroot"] == alone["root"] and alone["path"] == []


def test_closing_parentheses():
    rng = random.Random(6)
    for n in (1, 2, 40, 3000):
        bits, depth, left = [1], 1, n - 1
        while depth or left:
            down = depth and (not left or depth > 1 and rng.random() < 0.5 or depth > 900)
            bits.append(-1 if down and (depth > 1 or not left) else 1)
            depth, left = depth + bits[-1], left - (bits[-1] == 1)
        stack, expected = [], {}
        for i, b in enumerate(bits):
            if b == 1:
                stack.append(i)
            else:
                expected[stack.pop()] = i
        opens = np.flatnonzero(np.array(bits) == 1)
        assert trie.find_close(np.cumsum(bits), opens).tolist() == [expected[i] for i in opens.tolist()]


def trie_by_hand(talks):
    members, ends = collections.defaultdict(list), collections.defaultdict(list)
    for key, turns in talks.items():
        ends[turns].append(key)
        for d in range(len(turns) + 1):
            members[turns[:d]].append(key)
    children = collections.Counter(k[:-1] for k in members if k)
    saved, leaves = collections.Counter(), collections.Counter()
    for start, who in members.items():
        for d in range(len(start) + 1):
            saved[start[:d]] += (len(who) - 1) * len((start[-1][1] if start else "").split())
            leaves[start[:d]] += not children[start]
    return {
        (min(who), len(k), min(members[k[:-1]]) if k else None, len(who), children[k], leaves[k], saved[k], sha(",".join(map(str, sorted(ends[k])))))
        for k, who in members.items()
    }


@pytest.mark.parametrize("stretch", [1, 7, 1 << 20])
def test_trie_of_made_up_conversations(spark, stretch):
    rng = random.Random(7)
    turn = lambda: (rng.choice(["user", ""]), rng.choice(["a b", "", "c"]))
    talks = {i: tuple(turn() for _ in range(rng.choice([1, 2, 3, 9]))) for i in range(150)}
    talks |= {i: talks[3] for i in range(200, 260)}
    rows = [(key, place, *t) for key, turns in talks.items() for place, t in enumerate(turns)]
    rng.shuffle(rows)
    rows = [(k, p or None, r or None, t or None) for k, p, r, t in rows]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("code", F.lit(1))
    turnless = spark.createDataFrame([(500,), (501,)], "conv_id long").withColumn("turns", F.expr("slice(array(named_struct('code', X'00', 'words', 0)), 1, 0)"))
    got = trie.trie(trie.sequences(df).unionByName(turnless), stretch=stretch).collect()
    expected = trie_by_hand(talks | {500: (), 501: ()})
    assert len(got) == len(expected) and {tuple(r[c] for c in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")) for r in got} == expected
    assert trie.trie(trie.sequences(df.limit(0))).count() == 0


def counts_by_hand(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    filled = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    places = collections.defaultdict(list)
    for i in range(len(words) - 4):
        places[tuple(words[i : i + 5])].append(i)
    repeated = {i + k for found in places.values() if len(found) > 1 for i in found for k in range(5)}
    echoes = sum(a == b for a, b in zip(words, words[1:]))
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(filled) - len(set(filled)), len(repeated), len(filled), echoes]


def test_counts_of_texts(spark):
    rng = random.Random(8)
    texts = TEXTS * 2 + ["".join(rng.choices(["a", "b", " ", " ", "\n", "é", "|"], k=60)) for _ in range(300)]
    df = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "id long, text string, n_words int")
    for r in rules.measure(df).collect():
        assert [r[c] for c in rules.COUNTS] == counts_by_hand(texts[r["id"]])
    assert rules.measure(df.limit(0)).count() == 0


def test_rules_judge_unseen_documents(spark):
    rng = random.Random(9)
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randint(2, 9)))
    good = lambda: " ".join(word() for _ in range(40))
    bad = [lambda: " ".join(word() + "&*" for _ in range(40)), lambda: " ".join(w for _ in range(20) for w in [word()] * 2)]
    texts = [good() if i % 3 else bad[i % 2]() for i in range(600)] + TEXTS
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(400)] + [(None, 1), (401, None), (402, 7)], "doc_id long, quality int")
    learned = rules.fit(df, labels)
    assert 2 <= len(learned) <= 4
    verdicts = {r["doc_id"]: r["kept"] for r in rules.measure(df).select("doc_id", rules.kept(learned).alias("kept")).collect()}
    assert len(verdicts) == len(texts) and sum(verdicts[i] == (i % 3 > 0) for i in range(400, 600)) >= 196
    assert not any(verdicts[600 + i] for i in range(7))
    assert rules.fit(df, labels.limit(0)) == []
