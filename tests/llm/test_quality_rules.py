import random
import re
from collections import Counter

from affil.llm.quality_rules import judge_quality

WORD = re.compile("[^\x20\x09-\x0D]+")


def brute(text):
    text = text or ""
    words = WORD.findall(text)
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    covered = {i + k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    longest = 0
    for i in range(len(words)):
        for j in range(i):
            k = 0
            while i + k < len(words) and words[i + k] == words[j + k]:
                k += 1
            longest = max(longest, k)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(covered), sum(len(words[i]) for i in covered), longest if longest >= 5 else 0)


def test_measures_equal_brute_force(spark):
    rng = random.Random(9)
    words = ["a", "b", "été", "x|y", "日本", "c#", "\n", "\n", "\x0b", "\x1f", "\xa0"]
    docs = []
    for i in range(250):
        phrases = [[rng.choice(words) for _ in range(rng.randint(1, 14))] for _ in range(5)]
        docs.append((i, rng.choice(["", " ", "\n"]) + rng.choice([" ", "  "]).join(
            w for _ in range(rng.randint(0, 9)) for w in rng.choice(phrases)) + rng.choice(["", "\n", " \n", "\n\n"])))
    docs += [(250, None), (251, ""), (252, " \n\t"), (253, "w " * 300), (254, "one\none\n one\none"), (3, docs[3][1])]
    df = spark.createDataFrame([(*d, "kept?") for d in docs], "doc_id long, text string, kept string").repartition(3)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "repeat_chars", "longest_repeat_words"]
    got = judge_quality(df).collect()
    assert len(got) == len(docs)
    texts = dict(docs)
    for r in got:
        want = brute(texts[r.doc_id])
        assert tuple(r[n] for n in names) == want, repr(texts[r.doc_id])
        assert r.base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0])
        assert not (r.kept and r.base_failed)


def test_one_long_repeat_is_rejected(spark):
    fresh = (f"w{i}" for i in range(10**6))
    text = lambda n: " ".join(next(fresh) for _ in range(n))
    passage, short = text(150), text(60)
    docs = [(1, f"{text(400)} {passage} {text(1000)} {passage}"), (2, f"{text(400)} {short} {text(600)} {short}"), (3, text(900))]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    assert {r.doc_id: (r.base_failed, r.kept) for r in judge_quality(df).collect()} == {
        1: (False, False), 2: (False, True), 3: (False, True)}
    assert judge_quality(df.limit(0)).count() == 0


def test_memory_does_not_grow_with_the_batch():
    import tracemalloc

    import pyarrow as pa
    from affil.llm.quality_rules import _measured
    rng = random.Random(2)
    words = [f"w{i}" for i in range(3000)]
    texts = [" ".join(rng.choices(words, k=400)) for _ in range(1500)]
    batch = pa.RecordBatch.from_pydict({"row": list(range(len(texts))), "text": texts})
    tracemalloc.start()
    try:
        assert sum(out.num_rows for out in _measured(iter([batch]))) == len(texts)
        assert tracemalloc.get_traced_memory()[1] < 60e6
    finally:
        tracemalloc.stop()
