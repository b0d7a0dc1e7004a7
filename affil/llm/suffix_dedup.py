"""Removal of byte passages that occur earlier in a corpus.

A byte goes when a string of ``length`` bytes that covers it also starts
earlier: in a document with a smaller id, or further up in the same one.

The work is a suffix sort cut off at ``length`` bytes, by bucket-pointer
refinement.  Suffixes are never sorted by comparing text; they share a bucket
while their leading bytes agree, and a bucket's pointer is its earliest suffix:

1. Initial buckets are q-grams.  Of the ``length - q + 1`` q-grams in a string
   the one with the smallest identifier stands for it, so neighbouring suffixes
   mostly share one and travel as a single *run*, a few dozen suffixes per row.
   The choice depends on the string's own bytes alone: equal strings always
   meet in the same bucket.
2. A run alone in its bucket has no match and is finished.  Of equal runs all
   but the earliest are finished too: each of their suffixes points to it.
3. What is left shares its q-gram with a different run.  It is split in halves
   whose common part is longer, which are bucketed again by the identifier of
   that longer part (the q-gram with the bytes at later offsets), and so on
   until the buckets are full ``length``-byte strings.  Each level reuses what
   the one before has settled and holds a small share of the text.

A bucket shared by very many documents is no burden to one task: each batch of
documents sends one row per distinct run, and runs whose bucket is already seen
to be shared within a batch are dealt by their own identifier instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from affil.llm.strings import Substrings, buffer_of, mix, ranges, slices
from affil.llm.tables import stored

SLICE_BYTES = 1 << 20

# A row of a level: the bucket, the run's own identifier, the document and byte
# where its first suffix starts, its number of suffixes, and where its anchor
# q-gram starts (from the first suffix).
RUN = "bucket long, run long, doc_id long, start int, suffixes int, anchor int, state int"

# States of a row: to be compared in its bucket, known to share its bucket,
# present only to show others that the bucket is shared, finished as a repeat.
OPEN, SHARED, WITNESS, REPEAT = 0, 1, 2, 3


def _rows(bucket, run, doc, start, suffixes, anchor, **more):
    """The rows one batch contributes: of equal runs the earliest stays open, the
    others are repeats already."""
    order = np.lexsort((start, doc, run, bucket))
    bucket, run, doc, start, suffixes, anchor = (
        x[order] for x in (bucket, run, doc, start, suffixes, anchor))
    new_bucket = np.ones(len(bucket), bool)
    new_bucket[1:] = bucket[1:] != bucket[:-1]
    new_run = new_bucket.copy()
    new_run[1:] |= run[1:] != run[:-1]
    head = np.maximum.accumulate(np.where(new_run, np.arange(len(run)), 0))
    first = (doc == doc[head]) & (start == start[head])
    group = np.cumsum(new_bucket) - 1
    shared = np.bincount(group, weights=new_run)[group] > 1 if len(group) else new_run
    state = np.where(first, np.where(shared, SHARED, OPEN), REPEAT)
    place = np.where(state == OPEN, bucket, mix(run ^ (bucket << np.uint64(1))))
    place = np.where(state == REPEAT, mix(doc.astype(np.uint64) + start.astype(np.uint64)), place)
    witness = np.flatnonzero(new_bucket & shared)
    every = np.concatenate([np.arange(len(run)), witness])
    columns = {"bucket": np.concatenate([place, bucket[witness]]).view(np.int64),
               "run": run[every].view(np.int64), "doc_id": doc[every],
               "start": start[every].astype(np.int32),
               "suffixes": suffixes[every].astype(np.int32),
               "anchor": anchor[every].astype(np.int32),
               "state": np.concatenate([state, np.full(len(witness), WITNESS)]).astype(np.int32)}
    for name, (data, offsets) in more.items():
        picked = order[every]
        sizes = np.where(columns["state"] < WITNESS, np.diff(offsets)[picked], 0)
        body = data[ranges(offsets[:-1][picked], sizes)]
        bounds = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
        columns[name] = pa.Array.from_buffers(
            pa.binary(), len(sizes), [None, pa.py_buffer(bounds), pa.py_buffer(body)])
    return pa.RecordBatch.from_pydict(columns)


def _initial_runs(length: int, gram: int):
    width = length - gram + 1

    def runs_of(data: np.ndarray, offsets: np.ndarray, doc: np.ndarray, skipped: int):
        if len(data) < length:
            return None
        text = Substrings(data)
        ids = text.grams(gram)
        least, span = ids, 1
        while span * 2 <= width:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        if span < width:
            least = np.minimum(least[:len(least) - (width - span)], least[width - span:])
        inside = np.zeros(len(data) + 1, np.int64)
        sizes = np.diff(offsets)
        long = sizes >= length
        np.add.at(inside, offsets[:-1][long], 1)
        np.add.at(inside, offsets[1:][long] - length + 1, -1)
        at = np.flatnonzero(np.cumsum(inside)[:len(least)] > 0)
        if not len(at):
            return None
        row = np.searchsorted(offsets, at, side="right") - 1
        new = np.ones(len(at), bool)
        # A string that starts with its own anchor is the last to have that anchor.
        new[1:] = ((least[at[1:]] != least[at[:-1]]) | (at[1:] != at[:-1] + 1)
                   | (row[1:] != row[:-1]) | (ids[at[:-1]] == least[at[:-1]]))
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(at)) - 1
        start, end, row = at[first], at[last], row[first]
        anchor, bucket = end.copy(), least[start]
        open_ = np.flatnonzero(ids[anchor] != bucket)
        while len(open_):
            anchor[open_] += 1
            open_ = open_[ids[anchor[open_]] != bucket[open_]]
        run = text.ids(start, end + length) ^ mix((anchor - start).astype(np.uint64))
        return _rows(bucket, run, doc[row], start - offsets[row] + skipped,
                     end - start + 1, anchor - start)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc = batch.column(0).to_numpy(zero_copy_only=False)
            data, offsets = buffer_of(batch.column(1))
            for a, b in slices(offsets, SLICE_BYTES):
                for skipped in range(0, max(1, int(offsets[b] - offsets[a])), SLICE_BYTES):
                    # Only a single long text takes more than one piece; pieces
                    # overlap so that every string lies whole in one of them.
                    low = int(offsets[a]) + skipped
                    high = min(int(offsets[b]), low + SLICE_BYTES + length - 1)
                    bounds = np.clip(offsets[a:b + 1], low, high) - low
                    if (out := runs_of(data[low:high], bounds, doc[a:b], skipped)) is not None:
                        yield out
    return run


def _finer_runs(length: int, size: int, of_texts: bool):
    """Splits runs by the distance of their suffixes from the anchor, ``size``
    distances together, and buckets each part by the bytes all its suffixes share.

    ``of_texts``: the runs are still to be cut from their texts.  That is done here, as
    a function of its own would hold a second Python worker for each task."""

    def parts(data: np.ndarray, offsets: np.ndarray, doc, start, suffixes, anchor):
        text = Substrings(data)
        low, high = (anchor - suffixes + 1) // size, anchor // size
        row = np.repeat(np.arange(len(doc)), high - low + 1)
        part = ranges(low, high - low + 1)
        first = np.maximum(anchor[row] - part * size - size + 1, 0)
        last = np.minimum(anchor[row] - part * size, suffixes[row] - 1)
        base = offsets[:-1][row]
        core = base + anchor[row] - part * size
        end = base + last + length
        # Of the suffixes in a part the common bytes start with the last of them.
        common = text.ids(core, core - size + 1 + length)
        bucket = mix(common + part.astype(np.uint64))
        run = text.ids(base + first, end if size > 1 else base + first + length // 2)
        run = run ^ mix((anchor[row] - first).astype(np.uint64))
        body = (data[ranges(base + first, end - base - first)],
                np.concatenate([[0], np.cumsum(end - base - first)]))
        return _rows(bucket, run, doc[row], start[row] + first, last - first + 1,
                     anchor[row] - first, piece=body)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _cut_pieces(batches, length) if of_texts else batches:
            doc, start, suffixes, anchor = (
                batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(4))
            data, offsets = buffer_of(batch.column(4))
            for a, b in slices(offsets, SLICE_BYTES):
                yield parts(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a],
                            doc[a:b], start[a:b], suffixes[a:b], anchor[a:b])
    return run


def _cut_pieces(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The bytes of each document's unfinished runs."""
    for batch in batches:
        data, offsets = buffer_of(batch.column(1))
        runs = batch.column(2)
        row = np.repeat(np.arange(len(runs)), runs.value_lengths().to_numpy(zero_copy_only=False))
        start, suffixes, anchor = (
            x.to_numpy(zero_copy_only=False).astype(np.int64) for x in runs.flatten().flatten())
        for a in range(0, len(row), 16384):
            part = slice(a, a + 16384)
            sizes = suffixes[part] - 1 + length
            body = data[ranges(offsets[row[part]] + start[part], sizes)]
            bounds = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column(0).take(pa.array(row[part])),
                "start": start[part].astype(np.int32),
                "suffixes": suffixes[part].astype(np.int32),
                "anchor": anchor[part].astype(np.int32),
                "piece": pa.Array.from_buffers(
                    pa.binary(), len(sizes), [None, pa.py_buffer(bounds), pa.py_buffer(body)])})


def _compared(runs: DataFrame) -> DataFrame:
    """Rows of a level once their buckets are compared: repeats, and the earliest
    of equal runs where others share their bucket."""
    bucket = Window.partitionBy("bucket")
    equal = Window.partitionBy("bucket", "run").orderBy("doc_id", "start")
    return (runs
            .withColumn("others", (F.min("run").over(bucket) < F.max("run").over(bucket))
                        | (F.max(F.col("state") == WITNESS).over(bucket)))
            .withColumn("place", F.rank().over(equal))
            .where(f"state != {WITNESS} AND (state != {OPEN} OR others OR place > 1)")
            .withColumn("state", F.when((F.col("state") == REPEAT) | (F.col("place") > 1), REPEAT)
                        .otherwise(SHARED))
            .drop("bucket", "run", "others", "place"))


def _removed(spans: pa.ListArray, length: int, row: int) -> np.ndarray:
    """Maximal removed byte ranges of one document, as rows of (start, end)."""
    start, suffixes = (x.to_numpy(zero_copy_only=False).astype(np.int64)
                       for x in spans[row].values.flatten())
    order = np.argsort(start, kind="stable")
    start, end = start[order], np.maximum.accumulate((start + suffixes - 1 + length)[order])
    new = np.ones(len(start), bool)
    new[1:] = start[1:] > end[:-1]
    first = np.flatnonzero(new)
    return np.column_stack([start[first], end[np.append(first[1:], len(start)) - 1]])


def _without_repeats(length: int, as_text: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_columns - 2
            data, offsets = buffer_of(batch.column(n))
            spans = batch.column(n + 1)
            kept, removed, count = [], [], []
            for row, known in enumerate(spans.is_valid().to_pylist()):
                text = data[offsets[row]:offsets[row + 1]]
                cut = _removed(spans, length, row) if known else np.empty((0, 2), np.int64)
                count.append(len(cut))
                removed.append(int((cut[:, 1] - cut[:, 0]).sum()))
                bounds = [0, *cut.ravel().tolist(), len(text)]
                parts = [text[a:b].tobytes() for a, b in zip(bounds[::2], bounds[1::2])]
                kept.append("".join(p.decode("utf-8", "ignore") for p in parts) if as_text else b"".join(parts))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:n], pa.array(kept, pa.string() if as_text else pa.binary()), pa.array(np.diff(offsets)),
                 pa.array(removed, pa.int64()), pa.array(count, pa.int64())],
                names=[*batch.schema.names[:n], *RESULT])
    return run


RESULT = ["kept", "n_bytes", "n_removed", "n_spans"]


def remove_repeated_passages(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                             length: int = 100, gram: int = 32, as_text: bool = False) -> DataFrame:
    """Every row of ``docs`` with ``kept`` (its UTF-8 bytes outside repeated
    passages, joined), ``n_bytes``, ``n_removed`` and ``n_spans`` (maximal
    removed ranges).  Matches are judged on the input, never across documents.

    With ``as_text``, ``kept`` is a string without the characters that are only
    partly kept.

    Null and empty texts keep nothing and lose nothing.  Rows without an id are
    kept whole and match nothing.  An id names one text: rows repeating an id
    count as one document and get the same result.  Input columns named like a
    result column are replaced.
    """
    if not 1 < gram < length:
        raise ValueError("gram must lie between 1 and length")
    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    told = source.where("doc_id IS NOT NULL AND text IS NOT NULL")
    level = stored(_compared(told.mapInArrow(_initial_runs(length, gram), RUN)), "passage-runs")
    repeats = level.where(f"state = {REPEAT}")
    open_runs = level.where(f"state = {SHARED}").groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "suffixes", "anchor")).alias("runs"))
    pieces = told.join(open_runs, "doc_id").select("doc_id", "text", "runs")
    half = 1 << max(0, (length - gram + 1).bit_length() - 2)
    for size in sorted({half, max(1, half // 4), 1}, reverse=True):
        runs = pieces.mapInArrow(_finer_runs(length, size, of_texts=size == half), RUN + ", piece binary")
        level = stored(_compared(runs if size > 1 else runs.drop("piece")), "passage-runs")
        repeats = repeats.unionByName(level.where(f"state = {REPEAT}").drop("piece"))
        if size > 1:
            pieces = level.where(f"state = {SHARED}").select(
                "doc_id", "start", "suffixes", "anchor", "piece")
    spans = repeats.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "suffixes")).alias("spans"))
    others = [c for c in docs.columns if c not in RESULT]
    joined = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in others]).alias("row"),
        F.col(doc_id).cast("long").alias("key"), F.col(text).alias("text"),
    ).join(spans.withColumnRenamed("doc_id", "key"), "key", "left").select("row", "text", "spans")
    schema = (f"row {joined.schema['row'].dataType.simpleString()}, kept {'string' if as_text else 'binary'}, "
              "n_bytes long, n_removed long, n_spans long")
    return joined.mapInArrow(_without_repeats(length, as_text), schema).select("row.*", *RESULT)


def repeated_passages_removed(spark, base_dir: str) -> DataFrame:
    """What the removal of repeated 100-byte passages leaves of each document."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_passages(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
