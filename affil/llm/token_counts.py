"""Token counts of documents without tokenising them.

A tokenizer encodes each pre-token on its own, so a document's token count is the
sum over its pre-tokens of how many pieces each has:

1. the distinct pre-tokens of all documents, with their frequencies, and the
   number of pieces of each, counted once;
2. each document's pre-token frequencies, joined to those numbers and summed.

The ``frequent`` most common pre-tokens, a table of fixed size, are known to every
task, which spares the join most of the text and every hot key: each of the other
pre-tokens holds less than 1/``frequent`` of all occurrences.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affil.llm.bpe import encoder, tokenizer_file
from affil.llm.tables import stored

# Distinct pre-tokens a task gathers before it passes their frequencies on.
HELD_PIECES = 1 << 19


def _frequencies(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cut, seen = encoder(path).pre_tokens, Counter()
        for batch in batches:
            for text in batch.column(0):
                seen.update(cut(text.as_py() or "") or ())
                if len(seen) >= HELD_PIECES:
                    yield pa.RecordBatch.from_pydict({"piece": list(seen), "n": list(seen.values())})
                    seen = Counter()
        if seen:
            yield pa.RecordBatch.from_pydict({"piece": list(seen), "n": list(seen.values())})
    return run


def _piece_sizes(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = encoder(path).count
        for batch in batches:
            tokens = pa.array([count(p) for p in batch.column(0).to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, tokens], names=["piece", "n", "tokens"])
    return run


def _rare_pieces(path: str, sizes):
    """Per document one row with what is known of its count, under a key that no
    pre-token equals, as none has a space after a digit, and a row for each distinct pre-token left to look up."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, known = encoder(path), sizes.value
        for batch in batches:
            rows, pieces, counts, ids, n_bytes = [], [], [], [], []
            for number, doc_id, text in zip(*(batch.column(i).to_pylist() for i in range(3))):
                text = text or ""
                words = coder.pre_tokens(text)
                if words is None:
                    total, rare = len(coder.ids(text)) // 4, ()
                else:
                    found = list(map(known.get, words))
                    total = sum(filter(None, found))
                    rare = Counter(w for w, n in zip(words, found) if n is None) if None in found else ()
                others = [None] * len(rare)
                ids.append([doc_id, *others])
                n_bytes.append([len(text.encode()), *others])
                rows.append([number] * (len(rare) + 1))
                pieces.append([f"{number} ", *rare])
                counts.append([total, *(rare.values() if rare else ())])
            flat = chain.from_iterable
            yield pa.RecordBatch.from_pydict({
                "row": pa.array(flat(rows), pa.int64()), "piece": pa.array(flat(pieces), pa.string()),
                "n": pa.array(flat(counts), pa.int64()), "doc_id": pa.array(flat(ids), pa.int64()),
                "n_bytes": pa.array(flat(n_bytes), pa.int64())})
    return run


def count_tokens(docs: DataFrame, tokenizer: str, text: str = "text", doc_id: str = "doc_id",
                 frequent: int = 65536) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row of ``docs``, as
    the tokenizer's library counts them without begin or end tokens.

    Null and empty texts have no tokens.  Rows are counted one by one, repeated
    rows and rows without an id too; other columns are not used.
    """
    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    vocabulary = stored(
        source.select("text").mapInArrow(_frequencies(tokenizer), "piece string, n long")
        .groupBy("piece").agg(F.sum("n").alias("n"))
        .mapInArrow(_piece_sizes(tokenizer), "piece string, n long, tokens long"), "pre-tokens")
    common = vocabulary.orderBy(F.desc("n"), "piece").limit(frequent).select("piece", "tokens").collect()
    sizes = docs.sparkSession.sparkContext.broadcast({r.piece: r.tokens for r in common})
    numbered = source.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    return (numbered.mapInArrow(_rare_pieces(tokenizer, sizes),
                                "row long, piece string, n long, doc_id long, n_bytes long")
            .join(vocabulary.select("piece", "tokens"), "piece", "left")
            .groupBy("row").agg(F.max("doc_id").alias("doc_id"), F.max("n_bytes").alias("n_bytes"),
                                F.sum(F.col("n") * F.coalesce("tokens", F.lit(1))).alias("n_tokens"))
            .drop("row"))


def document_token_counts(spark, base_dir: str, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return count_tokens(docs, tokenizer_file("word_bpe_49k.json")).withColumn(
        "over_limit", F.col("n_tokens") > limit)
