import os
import random
from functools import lru_cache

import numpy as np
import pyarrow as pa

from affil.llm.decontamination import (
    CELLS, _common_counts, _items, _words, common_words, contaminated, contaminated_documents)
from affil.llm.strings import buffer_of


def test_longest_common_subsequence():
    rng = random.Random(1)
    for _ in range(500):
        a, b = ([rng.randint(0, 4) for _ in range(rng.randint(1, 12))] for _ in range(2))

        @lru_cache(None)
        def longest(i, j):
            if i == len(a) or j == len(b):
                return 0
            return longest(i + 1, j + 1) + 1 if a[i] == b[j] else max(longest(i + 1, j), longest(i, j + 1))
        places = common_words(a, b)
        assert len(places) == longest(0, 0) and places == sorted(set(places))
        rest = iter(b)
        assert all(a[i] in rest for i in places)


def test_finds_every_document_that_quotes_an_item(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    items = spark.read.parquet(f"{folder}/benchmark.parquet").collect()
    quoted = {(d.doc_id, i.item_id) for d in docs for i in items if i.text in (d.text or "")}
    found = {(r.doc_id, r.item_id) for r in contaminated_documents(spark, folder).collect()}
    assert quoted and quoted <= found
    assert len(found - quoted) <= 2 + 0.05 * len(quoted)


def test_paraphrases_and_odd_rows(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(3, 8)))
    text = lambda n: [word() for _ in range(n)]
    question, answer = text(24), text(6)
    item = " ".join(question) + "? " + " ".join(answer) + "."
    reworded = [w if k % 3 else word() for k, w in enumerate(question)]
    docs = [(i, " ".join(text(rng.randint(30, 300)))) for i in range(60)]
    docs += [(100, " ".join(text(50) + [item.upper()] + text(80))),
             (101, " ".join(text(70) + reworded + answer + text(10))),
             (102, " ".join(text(70) + reworded[:12] + text(40))),
             (103, None), (104, ""), (None, item), (100, item)]
    df = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame([(1, item), (1, item), (2, None), (3, " . ")], "item_id long, text string")
    found = [(r.doc_id, r.item_id) for r in contaminated(df, benchmark).collect()]
    assert sorted(found, key=str) == [(100, 1), (100, 1), (101, 1), (None, 1)]
    assert contaminated(df.limit(0), benchmark).count() == 0 == contaminated(df, benchmark.limit(0)).count()


def test_counts_of_many_stretches_equal_those_of_each():
    rng = random.Random(2)
    words = lambda n: " ".join(str(rng.randint(0, 30)) for _ in range(n))
    known = _items([5, 6, 7, 8, 9], [words(n) for n in (1, 7, 65, 40, 64)], np.ones((CELLS + 1, 2), np.float32))
    text = _words(*buffer_of(pa.array([words(400)])))[1]
    for i in (0, 1, 3, 4):
        low = np.arange(0, 400, 9)
        high = np.minimum(low + 3 * len(known.words[i]), 400)
        counts = _common_counts(known, np.full(len(low), i), text, low, high)
        assert counts.tolist() == [len(common_words(known.words[i], text[a:b].tolist())) for a, b in zip(low, high)]


def test_finds_quotes_and_reworded_items_of_any_length(spark):
    rng = random.Random(8)
    # Made-up words, a few of them as common as articles are.
    words = ["".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 8))) for _ in range(3000)]
    text = lambda n: rng.choices(words, [1 / (k + 3) for k in range(len(words))], k=n)
    items, docs, wanted = [], [(-1, " ".join(text(3000)))], set()
    for n in (5, 8, 10, 16, 24, 40, 64, 65, 200, 300, 500):
        for _ in range(8):
            item, i = text(n), len(items)
            body = n - n // 5
            items.append((i, " ".join(item[:body]) + ". " + " ".join(item[body:]) + "."))
            docs.append((i, " ".join(text(rng.randint(0, 90)) + item + text(rng.randint(0, 90)))))
            wanted.add((i, i))
            if n >= 16:
                for k in rng.sample(range(body), int(0.45 * n)):
                    item[k] = "other"
                docs.append((1000 + i, " ".join(text(rng.randint(0, 90)) + item + text(rng.randint(0, 90)))))
                wanted.add((1000 + i, i))
    found = {(r.doc_id, r.item_id) for r in contaminated(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert wanted <= found
    # Half of a very short item stands in many texts by chance.
    short = {i for i, item in items if len(item.split()) < 16}
    assert not [pair for pair in found - wanted if pair[1] not in short]


def test_only_the_search_needs_python_workers(spark, capsys):
    docs = spark.range(3).selectExpr("id AS doc_id", "'some words of a text' AS text")
    items = spark.range(1).selectExpr("id AS item_id", "'other words of an item' AS text")
    contaminated(docs, items).explain()
    plan = capsys.readouterr().out
    assert "MapInArrow" in plan and "ExistingRDD" not in plan
