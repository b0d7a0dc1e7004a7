import random
import zlib
from collections import defaultdict
from itertools import combinations

from affil.llm import sharding


def test_capacity_is_the_least_possible():
    rng = random.Random(4)
    for _ in range(200):
        sizes = [rng.randint(0, 20) for _ in range(rng.randint(1, 8))]
        shards = rng.randint(1, 4)
        largest = lambda cuts: max(sum(sizes[a:b]) for a, b in zip([0, *cuts], cuts))
        ways = [sorted([*c, len(sizes)]) for n in range(shards) for c in combinations(range(len(sizes) + 1), n)]
        cuts = sharding.least_capacity_cuts(sizes, shards)
        assert len(cuts) == shards and cuts == sorted(cuts) and cuts[-1] == len(sizes)
        assert largest(cuts) == min(map(largest, ways))
    assert sharding.least_capacity_cuts([], 3) == [0, 0, 0]


def test_every_row_has_a_place(spark, monkeypatch):
    monkeypatch.setattr(sharding, "SLOT_ROWS", 50)
    rng = random.Random(6)
    docs = [(i, f"text {rng.randint(0, 2000)} é" * rng.randint(0, 9)) for i in range(3000)]
    docs += [(i, "copy") for i in range(3000, 4000)] + [(4000, None), (None, "x"), (5, docs[5][1])]
    df = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, size int")
    rows = sharding.shard_documents(df, 7).collect()
    text = lambda t: (t or "").encode()
    assert sorted((r.doc_id or -1, r.size, r.text_crc32) for r in rows) == sorted(
        (d or -1, len(text(t)) + 8, zlib.crc32(text(t))) for d, t in docs)
    shards, groups = defaultdict(list), defaultdict(set)
    for r in rows:
        shards[r.shard].append(r)
        groups[r.text_crc32].add(r.shard)
    assert sorted(shards) == list(range(7)) and all(len(g) == 1 for g in groups.values())
    total = sum(r.size for r in rows)
    for members in shards.values():
        assert sorted(r.slot for r in members) == list(range(len(members)))
        assert abs(sum(r.size for r in members) - total / 7) < 0.15 * total / 7
    assert sharding.shard_documents(df.limit(0), 7).count() == 0


def test_large_texts_leave_the_other_shards_equal(spark):
    rng = random.Random(3)
    for large in ([0.1], [0.34], [0.3, 0.05, 0.041], [0.9]):
        sizes = [rng.randint(50, 150) for _ in range(20000)]
        total = sum(sizes) / (1 - sum(large))
        for part in large:
            sizes.insert(rng.randint(0, len(sizes)), int(part * total))
        filled = [0] * 24
        for size, shard in zip(sizes, sharding.shards_of(sizes, 24)):
            filled[shard] += size
        others = sorted(filled)[:-len(large)]
        assert min(others) > 0.9 * max(others)
    assert sharding.shards_of([5], 3) == [0] and sharding.shards_of([0, 0], 1) == [0, 0]

    docs = [(i, f"text number {i}") for i in range(4000)] + [(i, "one text of many copies") for i in range(4000, 5500)]
    shards = defaultdict(list)
    for r in sharding.shard_documents(spark.createDataFrame(docs, "doc_id long, text string"), 7).collect():
        shards[r.shard].append(r)
    sizes = sorted(sum(r.size for r in members) for members in shards.values())
    assert len(sizes) == 7 and sizes[0] > 0.9 * sizes[-2]
    assert all(sorted(r.slot for r in members) == list(range(len(members))) for members in shards.values())
