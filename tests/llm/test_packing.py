import itertools
import random
from collections import defaultdict

import numpy as np
import pytest

from affil.llm import packing
from affil.llm.bpe import Encoder, tokenizer_file

PATH = tokenizer_file("word_bpe_49k.json")


def test_cuts_are_the_cheapest():
    rng = random.Random(2)
    for _ in range(200):
        at = sorted(rng.sample(range(1, 40), rng.randint(1, 9)))
        at = sorted({*at, *range(10, at[-1], 10)})
        penalty = [rng.choice([0, 3, 9]) for _ in at]
        cost = lambda cuts: sum(10 - (b - a) + penalty[at.index(b)] for a, b in zip([0, *cuts], cuts))
        fits = lambda cuts: all(b - a <= 10 for a, b in zip([0, *cuts], cuts))
        ways = [[*c, at[-1]] for n in range(len(at)) for c in itertools.combinations(at[:-1], n)]
        assert cost(packing.best_cuts(at, penalty, 10, True)) == min(map(cost, filter(fits, ways)))


def check(rows, docs, length):
    coder = Encoder(PATH)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(r.ids) == 4 * r.length > 0
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
    assert by_doc.keys() == {d for d, _ in docs}
    for doc_id, text in docs:
        pieces = sorted(by_doc[doc_id], key=lambda r: r.start)
        want = coder.ids(text) + np.array([2], "<u4").tobytes()
        assert b"".join(bytes(p.ids) for p in pieces) == want
        at = 0
        for p in pieces:
            assert p.start == at and p.doc_tokens == len(want) // 4
            at += p.length
    padding = 0
    for pieces in by_sequence.values():
        at = 0
        for offset, size in sorted(pieces):
            assert offset == at
            at += size
        assert at <= length
        padding += 0 if at & (at - 1) == 0 else length - at
    return padding / max(1, sum(r.length for r in rows))


@pytest.mark.parametrize("block", [1 << 20, 3000])
def test_every_id_is_packed_once(spark, monkeypatch, block):
    monkeypatch.setattr(packing, "BLOCK_TOKENS", block)
    rng = random.Random(block)
    sentence = lambda: " ".join(rng.choice(["alpha", "beta", "Of", "été"]) for _ in range(rng.randint(1, 20))) + ". "
    docs = [(i, "".join(sentence() for _ in range(rng.randint(0, 40)))) for i in range(80)]
    docs += [(80, None), (81, ""), (82, "word " * 3000), (83, "日本")]
    rows = []
    batch = __import__("pyarrow").RecordBatch.from_pydict({"a": [d for d, _ in docs], "b": [t for _, t in docs]})
    monkeypatch.setattr(packing.TaskContext, "get", lambda: type("T", (), {"partitionId": lambda self: 3})())
    for out in packing._packer(PATH, 256, 2, 8)(iter([batch])):
        rows += [type("Row", (), r) for r in out.to_pylist()]
    # Less than the longest sentence (21 tokens) stays empty per window on average.
    assert check(rows, docs, 256) < 21 / 256


def test_dataframe(spark):
    docs = [(1, "One. Two."), (2, None), (3, "x " * 9000)]
    df = spark.createDataFrame([(*d, 5) for d in docs], "doc_id long, text string, start int").repartition(2)
    check(packing.pack_documents(df, PATH).collect(), docs, 4096)
    assert packing.pack_documents(df.limit(0), PATH).count() == 0
