import random

import pytest

from affil.llm.suffix_dedup import remove_repeated_passages


def brute(docs, length):
    seen, out = set(), {}
    for doc_id, text in sorted(docs):
        data = (text or "").encode()
        cut = [False] * len(data)
        for i in range(len(data) - length + 1):
            string = data[i:i + length]
            if string in seen:
                cut[i:i + length] = [True] * length
            seen.add(string)
        spans = sum(c and not (i and cut[i - 1]) for i, c in enumerate(cut))
        out[doc_id] = (bytes(b for b, c in zip(data, cut) if not c), len(data), sum(cut), spans)
    return out


def result(df):
    return {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in df.collect()}


def random_docs(seed):
    rng = random.Random(seed)
    words = ["ab", "é", "the", "of", "xyz", "q", "lorem", " ", "\n"]
    passages = ["".join(rng.choice(words) for _ in range(rng.randint(5, 90))) for _ in range(12)]
    docs = [(i, "".join(rng.choice([rng.choice(passages), rng.choice(words) * rng.randint(1, 40)])
                        for _ in range(rng.randint(0, 14)))) for i in range(60)]
    return docs + [(60, None), (61, ""), (62, "a" * 500), (63, "ab" * 300), (64, docs[3][1]),
                   (65, docs[3][1]), (66, "x" * 19), (67, "a" * 20)]


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("length,gram", [(100, 32), (20, 6)])
def test_equals_brute_force(spark, seed, length, gram):
    docs = random_docs(seed)
    random.Random(seed).shuffle(docs)
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    assert result(remove_repeated_passages(df, length=length, gram=gram)) == brute(docs, length)


def test_long_text_is_compared_across_its_pieces(spark, monkeypatch):
    from affil.llm import suffix_dedup
    rng = random.Random(5)
    body = "".join(rng.choice("abcdefgh ") for _ in range(6000))
    docs = [(1, body), (2, body[2500:3700] + "!" + body[:300]), (3, body[100:180])]
    one = suffix_dedup._initial_runs(100, 32)
    monkeypatch.setattr(suffix_dedup, "SLICE_BYTES", 1000)
    import pyarrow as pa
    batch = pa.RecordBatch.from_pydict({"a": [d for d, _ in docs], "b": [t for _, t in docs]})
    starts = set()
    for out in one(iter([batch])):
        for r in out.to_pylist():
            if r["state"] != suffix_dedup.WITNESS:
                new = {(r["doc_id"], r["start"] + i) for i in range(r["suffixes"])}
                assert not new & starts
                starts |= new
    assert starts == {(d, i) for d, t in docs for i in range(len(t) - 99)}


def test_odd_rows(spark):
    text = "A sentence that is long enough to be found again, number one of several. " * 2
    rows = [(5, text, "x"), (5, text, "y"), (None, text, "z"), (7, text, None), (8, None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, n_bytes string")
    got = remove_repeated_passages(df)
    assert sorted(got.columns) == sorted(["doc_id", "text", "kept", "n_bytes", "n_removed", "n_spans"])
    kept = sorted((r.doc_id or 0, len(r.kept)) for r in got.collect())
    first = [k for d, k in kept if d == 5]
    assert first[0] == first[1] > 0 and (7, 0) in kept and (8, 0) in kept and (0, len(text)) in kept


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_passages(df).count() == 0


def test_a_task_needs_one_python_worker(spark, monkeypatch, capsys):
    from affil.llm import suffix_dedup
    plans = []

    def stored(df, name, store=suffix_dedup.stored):
        capsys.readouterr()
        df.explain()
        plans.append(capsys.readouterr().out)
        return store(df, name)

    monkeypatch.setattr(suffix_dedup, "stored", stored)
    docs = spark.range(4).selectExpr("id AS doc_id", "repeat('some words ', 20 + id) AS text")
    assert remove_repeated_passages(docs).count() == 4
    assert len(plans) == 4 and all(plan.count("MapInArrow") == 1 for plan in plans)
