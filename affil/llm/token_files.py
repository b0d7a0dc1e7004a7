"""Token ids of a corpus in compressed files that give single documents quickly.

A data set is a folder of Parquet tables:

* ``dictionary``: one row, a zstandard dictionary trained on the serialised id
  arrays of a bounded sample of documents, with its hash;
* ``segments``: documents in ascending id order, a few megabytes per row.  Every
  document is compressed on its own with the shared dictionary, so short
  documents shrink well and can be read alone: ``frames`` holds the compressed
  documents one after another, ``frame_ends`` where each ends, ``doc_ids`` and
  ``n_tokens`` whose they are.  ``dictionary_hash`` tells which dictionary
  they need;
* ``files``: how many ids each file of segments holds, from which every
  document's place in the whole id stream follows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from affil.llm.bpe import encoder, tokenizer_file
from affil.llm.tables import stored
from affil.session import new_job_dir

SAMPLE_CHARACTERS = 16384

# Pre-tokens that a worker remembers.
KNOWN_PIECES = 1 << 19

SEGMENT = ("file long, segment long, dictionary_hash string, first_id long, last_id long, tokens long, "
           "doc_ids array<long>, n_tokens array<long>, frame_ends array<long>, frames binary")


def train_dictionary(docs: DataFrame, tokenizer: str, documents: int = 1000,
                     size: int = 65536) -> bytes:
    """A dictionary for id arrays, from 16,384 successive characters each of about ``documents``
    documents; the hash of their id picks them and where the characters begin.  Too few texts to
    train on give an empty dictionary."""
    # Tasks send only rows in the hash range, so the driver gets no more than it needs.
    part = documents / max(docs.count(), documents)
    picked = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 32)) < int(part * (1 << 32))
    room = F.greatest(F.length("text") - SAMPLE_CHARACTERS, F.lit(0)) + 1
    start = F.pmod(F.xxhash64("doc_id", F.lit("start")), room).cast("int") + 1
    sample = (docs.where(picked & (F.col("text") != "")).limit(2 * documents)
              .select(F.substring("text", start, F.lit(SAMPLE_CHARACTERS)).alias("text")).collect())
    ids = encoder(tokenizer).ids
    arrays = [ids(r.text) for r in sample]
    try:
        return zstandard.train_dictionary(size, arrays).as_bytes()
    except zstandard.ZstdError:
        return b""


def _dictionary(data: bytes):
    return zstandard.ZstdCompressionDict(data) if data else None


def _frames(path: str, end_id: int, dictionary: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, end = encoder(path, KNOWN_PIECES), np.array([end_id], "<u4").tobytes()
        compress = zstandard.ZstdCompressor(level=1, dict_data=_dictionary(dictionary)).compress
        for batch in batches:
            arrays = [coder.ids(text.as_py()) + end for text in batch.column(1)]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column(0), "n_tokens": pa.array([len(a) // 4 for a in arrays], pa.int64()),
                "frame": pa.array(map(compress, arrays), pa.binary())})
    return run


def _segments(dictionary_hash: str, segment_bytes: int):
    """Gathers the ordered frames of one partition, which becomes one file."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, number, held, size = TaskContext.get().partitionId(), 0, [], 0

        def segment():
            ids, tokens, frames = zip(*held)
            known = [i for i in ids if i is not None]
            return pa.RecordBatch.from_pylist([{
                "file": file, "segment": number, "dictionary_hash": dictionary_hash,
                "first_id": min(known, default=None), "last_id": max(known, default=None),
                "tokens": sum(tokens), "doc_ids": ids, "n_tokens": tokens,
                "frame_ends": np.cumsum([len(f) for f in frames]).tolist(), "frames": b"".join(frames),
            }], schema=schema)

        schema = pa.schema([("file", pa.int64()), ("segment", pa.int64()), ("dictionary_hash", pa.string()),
                            ("first_id", pa.int64()), ("last_id", pa.int64()), ("tokens", pa.int64()),
                            ("doc_ids", pa.list_(pa.int64())), ("n_tokens", pa.list_(pa.int64())),
                            ("frame_ends", pa.list_(pa.int64())), ("frames", pa.binary())])
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                held.append(row)
                size += len(row[2])
                if size >= segment_bytes:
                    yield segment()
                    number, held, size = number + 1, [], 0
        if held:
            yield segment()
    return run


def write_token_files(docs: DataFrame, path: str, tokenizer: str, text: str = "text",
                      doc_id: str = "doc_id", end_id: int = 2,
                      segment_bytes: int = 4 << 20) -> None:
    """Write the token ids of every row of ``docs``, each followed by ``end_id``, to
    the new folder ``path`` in ascending order of ``doc_id`` (rows without an id
    first).  Null and empty texts are written as ``end_id`` alone; repeated rows
    are written again; other columns are not used."""
    spark = docs.sparkSession
    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    dictionary = train_dictionary(source, tokenizer)
    name = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(name, dictionary)], "dictionary_hash string, dictionary binary"
                          ).coalesce(1).write.parquet(f"{path}/dictionary")
    frames = stored(source.mapInArrow(_frames(tokenizer, end_id, dictionary),
                                      "doc_id long, n_tokens long, frame binary"), "token-frames")
    (frames.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(_segments(name, segment_bytes), SEGMENT).write.parquet(f"{path}/segments"))
    (spark.read.schema(SEGMENT).parquet(f"{path}/segments").groupBy("file").agg(F.sum("tokens").alias("tokens"))
     .coalesce(1).write.parquet(f"{path}/files"))


def _decoded(dictionary: bytes, name: str, wanted: frozenset | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompress = zstandard.ZstdDecompressor(dict_data=_dictionary(dictionary)).decompress
        for batch in batches:
            for row in batch.to_pylist():
                if row["dictionary_hash"] != name:
                    raise ValueError("a segment was written with another dictionary")
                sizes, ends, body = row["n_tokens"], row["frame_ends"], row["frames"]
                starts = (np.cumsum(sizes) - sizes + row["before"]).tolist()
                picked = [i for i, d in enumerate(row["doc_ids"]) if wanted is None or d in wanted]
                for a in range(0, len(picked), 1024):
                    part = picked[a:a + 1024]
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": pa.array([row["doc_ids"][i] for i in part], pa.int64()),
                        "start": pa.array([starts[i] for i in part], pa.int64()),
                        "n_tokens": pa.array([sizes[i] for i in part], pa.int64()),
                        "ids": pa.array([decompress(body[ends[i - 1] if i else 0:ends[i]]) for i in part],
                                        pa.binary())})
    return run


def read_token_files(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``
    (little-endian unsigned 32-bit) of every document, or only of ``doc_ids``:
    then only the segments that hold them are decoded, and of those only their frames."""
    dictionary = spark.read.parquet(f"{path}/dictionary").first()
    segments = spark.read.schema(SEGMENT).parquet(f"{path}/segments")
    # One row per file written, so both windows are small.
    files = spark.read.schema("file long, tokens long").parquet(f"{path}/files").select(
        "file", (F.sum("tokens").over(Window.orderBy("file")) - F.col("tokens")).alias("earlier_files"))
    places = (segments.select("file", "segment", "tokens").join(files, "file").select(
        "file", "segment", (F.col("earlier_files") - F.col("tokens") + F.sum("tokens").over(
            Window.partitionBy("file").orderBy("segment"))).alias("before")))
    wanted = None
    if doc_ids is not None:
        wanted = frozenset(doc_ids)
        segments = segments.where(F.exists(F.array(*map(F.lit, sorted(wanted))), lambda d: d.between(
            F.col("first_id"), F.col("last_id")))) if wanted else segments.limit(0)
    return segments.join(places, ["file", "segment"]).mapInArrow(
        _decoded(bytes(dictionary.dictionary), dictionary.dictionary_hash, wanted),
        "doc_id long, start long, n_tokens long, ids binary")


def token_file_contents(spark, base_dir: str) -> DataFrame:
    """What the token files of all documents hold, read back from them."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    path = new_job_dir(spark, "token-files")
    write_token_files(docs, path, tokenizer_file("byte_bpe_50k.json"))
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
