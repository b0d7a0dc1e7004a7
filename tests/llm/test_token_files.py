import numpy as np
import pytest

from affil.llm import token_files
from affil.llm.bpe import Encoder, tokenizer_file
from affil.session import new_job_dir

PATH = tokenizer_file("byte_bpe_50k.json")


@pytest.mark.parametrize("segment", [4 << 20, 900])
def test_round_trip(spark, segment):
    docs = [(i * 7 % 311 - 40, f"Document {i} says hello to {i * i}. " * (i % 9)) for i in range(300)]
    docs += [(900, None), (901, "é日本\n" * 5000), (None, "no id"), (5000, docs[3][1])]
    df = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, start int").repartition(4)
    path = new_job_dir(spark, "test")
    token_files.write_token_files(df, path, PATH, segment_bytes=segment)
    got = token_files.read_token_files(spark, path).collect()
    library, at = Encoder(PATH).tokenizer, 0
    for want, r in zip(sorted(docs, key=lambda d: -10**9 if d[0] is None else d[0]), sorted(got, key=lambda r: r.start)):
        ids = library.encode(want[1] or "", add_special_tokens=False).ids + [2]
        assert (r.doc_id, r.start, r.n_tokens) == (want[0], at, len(ids))
        assert np.frombuffer(bytes(r.ids), "<u4").tolist() == ids
        at += len(ids)
    assert len(got) == len(docs)
    some = token_files.read_token_files(spark, path, [901, 900, 12345]).collect()
    assert sorted(r.doc_id for r in some) == [900, 901] and {r for r in some} <= {r for r in got}


def test_empty_table(spark):
    path = new_job_dir(spark, "test")
    token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), path, PATH)
    assert token_files.read_token_files(spark, path).count() == 0
