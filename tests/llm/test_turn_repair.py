"""Repair of conversations.  All of them are made up, and damaged on purpose, for these tests."""
import hashlib
import random
import re
from itertools import product

from affil.llm import turn_repair as t

ROLES = ["user", "assistant", "system", "tool", ""]


def plain_repair(rows):
    """(cost, audit, repaired) by trying every series of edits."""
    seen, kinds = set(), []
    for role, text in rows:
        inked = text.strip(" \t\n\x0b\f\r")
        kinds.append("gone" if not inked or (role, text) in seen else "cut" if inked[-1] not in ".!?" else "fine")
        seen.add((role, text))
    added = [((), ""), ((("user", ""),), "I"), ((("assistant", ""),), "I"), ((("user", ""), ("assistant", "")), "II")]
    options = [added]
    for (role, text), kind in zip(rows, kinds):
        more = 5 * (kind == "cut")
        edits = [((), "D", 2)]
        if kind != "gone":
            edits += [(((role, text),), "K", more), ((("user", text),), "R", 1 + more), ((("assistant", text),), "R", 1 + more)]
        options += [edits, added]
    best = None
    for series in product(*options):
        made = [turn for step in series for turn in step[0]]
        if re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "-" for role, _ in made)):
            cost = sum(step[2] if len(step) > 2 else 5 * len(step[1]) for step in series)
            found = (cost, "".join(step[1] for step in series), "\n".join(f"{r}:{x}" for r, x in made))
            best = min(best or found, found)
    return best


def report(rows):
    repair = t._Repair()
    for piece in t._pieces_of((0, i, role, text) for i, (role, text) in enumerate(rows)):
        repair.add(piece, t.END)
    return repair.report()


def test_repairs_are_the_cheapest():
    rng = random.Random(12)
    for _ in range(120):
        rows = [(rng.choice(ROLES), rng.choice(["Yes.", "No!", " ", "cut", "What? "])) for _ in range(rng.randint(0, 3))]
        cost, audit, repaired = plain_repair(rows)
        assert report(rows)[5:] == (cost, audit, hashlib.sha256(repaired.encode()).hexdigest()), rows


def test_counts():
    rows = [("system", "Be kind."), ("assistant", ""), ("user", "Hi."), ("user", "Hi."), ("assistant", "I thi"), ("tool", "x.")]
    assert report(rows)[:5] == (0, 1, 1, 1, 3)


def test_conversations_in_pieces_equal_whole_ones(spark):
    rng = random.Random(3)
    texts = ["Yes.", "No.", "", "cut", *[f"Text {i}." for i in range(300)]]
    chats = {c: [(rng.choice(ROLES[:4]), rng.choice(texts)) for _ in range(rng.choice([0, 1, 5, 9]))] for c in range(60)}
    # One conversation holds most rows; for a long stretch they are blank, in others nothing is wrong.
    chats[7] = ([(rng.choice(ROLES[:3]), rng.choice(texts)) for _ in range(700)] + [("user", " ")] * 900
                + [(ROLES[i % 2], f"Turn {i}.") for i in range(901)])
    want = {c: report(rows) for c, rows in chats.items()}
    data = [(c, i, role, text, 0) for c, rows in chats.items() for i, (role, text) in enumerate(rows)]
    rng.shuffle(data)
    df = spark.createDataFrame(data, "conv_id long, turn long, role string, text string, cost int")
    ids = spark.createDataFrame([(c,) for c in chats] * 2 + [(None,)], "conv_id long")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {r[0]: tuple(r[1:]) for r in t.repair_conversations(df, ids, piece_rows=100).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert got == want


def test_nulls_and_no_rows(spark):
    rows = [(1, None, "user", "Hi."), (1, 4, None, None), (1, 7, "assistant", "Yes."), (None, 1, "user", "x"), (2, None, "user", "a.")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r[0]: r for r in t.repair_conversations(df).collect()}
    assert got[1][1:8] == (2, 1, 0, 0, 2, 2, "KDK") and got[2][1:8] == (0, 0, 0, 0, 0, 2, "D")
    assert t.repair_conversations(df.limit(0)).count() == 0
