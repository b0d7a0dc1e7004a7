import random

from affil.llm.bpe import Encoder, tokenizer_file
from affil.llm.token_counts import count_tokens


def test_counts_equal_the_library(spark):
    path = tokenizer_file("word_bpe_49k.json")
    library = Encoder(path).tokenizer
    rng = random.Random(1)
    words = ["the", "The", "don't", "été", "12", "...", "日本", "<|endoftext|>", "\n", "qzxj", "12a", "!"]
    docs = [(i, " ".join(rng.choice(words[:rng.choice([6, 12])]) for _ in range(rng.randint(0, 60)))) for i in range(200)]
    docs += [(200, None), (201, ""), (202, " \n"), (None, "no id"), (7, docs[7][1]), (203, "long " * 20000)]
    df = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, piece string").repartition(3)
    want = sorted((d or -1, len((t or "").encode()), len(library.encode(t or "").ids)) for d, t in docs)
    for frequent in (65536, 4):
        got = count_tokens(df, path, frequent=frequent).collect()
        assert sorted((-1 if r.doc_id is None else r.doc_id or -1, r.n_bytes, r.n_tokens) for r in got) == want
    assert count_tokens(df.limit(0), path).count() == 0


def test_numbers_in_texts_do_not_change_counts(spark):
    path = tokenizer_file("byte_bpe_50k.json")
    library = Encoder(path).tokenizer
    # Rows are numbered from a multiple of 2**33 in each partition.
    numbers = " ".join(str((part << 33) + k) for part in range(3) for k in range(20))
    docs = [(i, f"row {i} of {numbers}") for i in range(30)]
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    got = {r.doc_id: r.n_tokens for r in count_tokens(df, path, frequent=4).collect()}
    assert got == {i: len(library.encode(t).ids) for i, t in docs}
