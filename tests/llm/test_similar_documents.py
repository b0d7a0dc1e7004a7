import random
import re

import pytest

from affil.llm.components import components
from affil.llm.similar_documents import similar_documents


def brute(docs, size, percent):
    def grams(text):
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall("[^\x20\x09-\x0D]+", text)
        return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()

    sets = {d: grams(t) for d, t in docs}
    group = {d: d for d in sets}

    def root(d):
        while group[d] != d:
            d = group[d]
        return d
    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[:i]:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted([root(a), root(b)])
                group[y] = x
    return {d: (len(sets[d]), root(d)) for d in ids}


@pytest.mark.parametrize("size,percent", [(3, 90), (5, 80), (2, 50)])
def test_equals_all_pairs(spark, size, percent):
    rng = random.Random(size)
    words = [f"w{i}" for i in range(300)] + ["É", "The"]
    passage = [rng.choice(words) for _ in range(40)]
    docs = []
    for _ in range(25):
        base = [rng.choice(words) for _ in range(rng.choice([1, 2, 4, 30, 80, 200]))]
        if rng.random() < 0.4:
            base += passage
        for _ in range(rng.choice([1, 2, 6, 14])):
            copy = list(base)
            for _ in range(rng.randint(0, 1 + len(copy) // 15)):
                copy[rng.randrange(len(copy))] = rng.choice(words).upper()
            docs.append(" ".join(copy))
            base = copy if rng.random() < 0.5 else base
    rng.shuffle(docs)
    docs = [*enumerate(docs), (9000, None), (9001, ""), (9002, " \n"), (9003, docs[0]), (9004, docs[0].upper())]
    df = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, n int").repartition(4)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(df, size=size, percent=percent).collect()}
    assert got == brute(docs, size, percent)


def test_odd_rows(spark):
    text = "one two three four five six seven"
    df = spark.createDataFrame([(4, text), (4, text), (None, text), (2, text), (3, None)], "doc_id long, text string")
    rows = sorted((r.doc_id or 0, r.n_shingles, r.component_id) for r in similar_documents(df).collect() if r.doc_id)
    assert rows == [(2, 3, 2), (3, 0, 3), (4, 3, 2), (4, 3, 2)]
    assert similar_documents(df).count() == 5
    assert similar_documents(df.limit(0)).count() == 0


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(205, 203), (203, 209), (7, 7)]
    random.Random(1).shuffle(edges)
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{100 + i: 100 for i in range(30)}, 203: 203, 205: 203, 209: 203}


def test_long_texts_that_differ_are_told_apart_by_their_sketches(spark, monkeypatch):
    from affil.llm import similar_documents as module
    kept = {}

    def stored(df, name, store=module.stored):
        kept.setdefault(name, []).append(store(df, name))
        return kept[name][-1]

    monkeypatch.setattr(module, "stored", stored)
    rng = random.Random(4)
    words = [f"w{i}" for i in range(30)]
    docs = [(i, " ".join(rng.choices(words, k=6000))) for i in range(6)]
    docs.append((6, docs[2][1] + " end"))
    groups = similar_documents(spark.createDataFrame(docs, "doc_id long, text string"), size=3, percent=90)
    assert {r.doc_id: r.component_id for r in groups.collect()} == {i: i for i in range(6)} | {6: 2}
    pairs = {(r.a, r.b) for df in kept["candidate-pairs"] for r in df.collect()}
    assert pairs == {(2, 6)}


def test_sketches_never_differ_more_than_their_sets(spark):
    import numpy as np
    from affil.llm.similar_documents import differing, sketches
    rng = np.random.default_rng(3)
    grams = rng.integers(0, 1 << 63, 3000).astype(np.uint64)
    sets = [np.unique(rng.choice(grams, n)) for n in (1, 40, 70, 130, 150, 600, 2900, 2900)] + [grams[:1500], grams[1:1501]]
    n = np.array([len(s) for s in sets])
    words, ends = sketches(np.repeat(np.arange(len(sets)), n), np.concatenate(sets), n)
    df = spark.createDataFrame([(i, words[a:b].tolist()) for i, (a, b) in enumerate(zip(ends, ends[1:]))], "i int, s array<long>")
    pairs = df.crossJoin(df.toDF("j", "t"))
    found = {(r.i, r.j): r.bits for r in pairs.withColumn("bits", differing(pairs.s, pairs.t)).collect()}
    assert all(bits <= len(np.setxor1d(sets[i], sets[j])) for (i, j), bits in found.items())
    assert found[8, 9] == 2 and found[6, 8] > 300
