"""The trie of conversation beginnings.  All conversations are made up for these tests."""
import hashlib
import random
from collections import defaultdict

from affil.llm.prefix_trie import SpillingQueue, trie_report, turn_codes


def plain_trie(chats):
    """All totals by going through every conversation's beginnings."""
    members, below = defaultdict(list), defaultdict(set)
    for conv_id, turns in chats.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv_id)
            if d:
                below[turns[:d - 1]].add(turns[:d])
    def leaves(n):
        return sum(map(leaves, below[n])) if below[n] else 1
    def saved(n):
        own = (len(members[n]) - 1) * len(n[-1][1].encode()) if n else 0
        return own + sum(map(saved, below[n]))
    return sorted((min(m), len(n), min(members[n[:-1]]) if n else None, len(m), len(below[n]), leaves(n), saved(n),
                   hashlib.sha256(",".join(str(c) for c in sorted(m) if chats[c] == n).encode()).hexdigest())
                  for n, m in list(members.items()))


def test_totals_equal_a_plain_count(spark):
    rng = random.Random(5)
    texts = ["", "a", "é", "ab", "b" * 40]
    chats = {c: tuple((rng.choice("ua"), rng.choice(texts)) for _ in range(rng.choice([1, 2, 3, 3, 6])))
             for c in range(400)}
    # A third of all conversations are the same, others begin so; one is long.
    same = (("u", "hello"), ("a", "hi"), ("u", "bye"))
    chats |= {c: same for c in range(1000, 1300)} | {c: same + ((str(c), "x"),) for c in range(1300, 1400)}
    chats[9] = tuple(("u", str(i)) for i in range(300))
    rows = [(c, i, r, t, "x") for c, turns in chats.items() for i, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, node string")
    for partitions in ("8", "1"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        try:
            got = sorted(map(tuple, trie_report(turn_codes(df)).collect()))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
            spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
        assert got == plain_trie(chats)


def test_nulls_ties_repeats_and_no_rows(spark):
    rows = [(1, None, "user", "first"), (1, 0, None, None), (1, 0, "a", "y"), (1, 0, "a", "x"), (1, 0, "a", "x"), (None, 1, "a", "b"),
            (2, 5, "user", "first"), (2, 6, "", "")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    chats = {1: (("user", "first"), ("", ""), ("a", "x"), ("a", "x"), ("a", "y")), 2: (("user", "first"), ("", ""))}
    assert sorted(map(tuple, trie_report(turn_codes(df)).collect())) == plain_trie(chats)
    assert trie_report(turn_codes(df.limit(0))).count() == 0
    turnless = spark.createDataFrame([(4, []), (3, None), (5, [])], "conv_id long, turns array<string>")
    assert [r[:7] for r in map(tuple, trie_report(turnless).collect())] == [(3, 0, None, 3, 0, 1, 0)]


def test_queue_spills_in_order():
    rng = random.Random(1)
    items = [(rng.randrange(50), rng.randrange(9), i) for i in range(5000)]
    queue = SpillingQueue(limit=100)
    for item in items:
        queue.push(item)
    assert queue.runs and len(queue.items) <= 100
    assert [i for k in range(50) for i in queue.take(k)] == sorted(items)
