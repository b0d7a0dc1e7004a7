"""Groups of documents whose word n-grams mostly agree (Jaccard similarity).

An exact similarity join with prefix filtering:

1. Each document becomes the set of its distinct n-grams, ordered rare first by
   counts over all documents.  Two sets that agree enough must share one of their
   first few n-grams, so only these prefixes are joined.  Documents with equal
   sets are one from here on.
2. A shared n-gram makes a candidate pair unless the sets' lengths, the places of
   their first common n-gram, or their sketches rule it out.  A sketch is a row of
   bits that each n-gram of the set flips one of; where two sketches differ, so do
   the sets.  Sketches grow with their sets, so they tell long texts apart as well.
3. Every candidate pair is verified once, on the whole sets.

A group of m near copies has m * m / 2 links, which nobody needs to find their
group.  So each prefix n-gram first links its documents to one of them, and
only pairs that are still in different groups are joined in full: no link
between groups is missed, and none within a group is searched for.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from affil.llm.components import components
from affil.llm.strings import Substrings, Words, buffer_of, mix, slices
from affil.llm.tables import stored

SLICE_BYTES = 1 << 20

# Cells of the table of n-gram counts, which every task holds.
CELLS = 1 << 20
_CHUNK = 1 << 14

# Bits that tell which documents' whole sets are needed.
ID_CELLS = 1 << 25

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def gram_sets(column: pa.Array, size: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Per slice of rows: its first and last row, and the distinct n-grams of its
    texts as (row in the slice, identifier), ordered by row.  A text of fewer words
    has one n-gram, all of them."""
    data, offsets = buffer_of(column)
    for a, b in slices(offsets, SLICE_BYTES):
        part, bounds = _LOWER[data[offsets[a]:offsets[b]]], offsets[a:b + 1] - offsets[a]
        words = Words(part, bounds)
        ids = Substrings(part).ids(words.start, words.end)
        grams, at = words.windows(ids, size)
        rows, grams = [words.row[at]], [grams]
        for short in range(1, size):
            few, at = words.windows(ids, short)
            keep = words.count[words.row[at]] == short
            rows.append(words.row[at][keep])
            grams.append(mix(few[keep] + np.uint64(short)))
        row, gram = np.concatenate(rows), np.concatenate(grams)
        order = np.lexsort((gram, row))
        row, gram = row[order], gram[order]
        new = np.ones(len(row), bool)
        new[1:] = (row[1:] != row[:-1]) | (gram[1:] != gram[:-1])
        yield a, b, row[new], gram[new]


def _cell(gram: np.ndarray) -> np.ndarray:
    return (gram >> np.uint64(44)).astype(np.int64) & (CELLS - 1)


def _counted(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(CELLS, np.int64)
        for batch in batches:
            for _, _, _, gram in gram_sets(batch.column(0), size):
                counts += np.bincount(_cell(gram), minlength=CELLS)
        counts = counts.astype(np.int32).reshape(-1, _CHUNK)
        yield pa.RecordBatch.from_pydict({"chunk": np.arange(len(counts), dtype=np.int32),
                                          "counts": pa.array([c.tobytes() for c in counts], pa.binary())})
    return run


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums the counts of each chunk and keeps their magnitude."""
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for chunk, counts in zip(*(c.to_pylist() for c in batch.columns)):
            total[chunk] = total.get(chunk, 0) + np.frombuffer(counts, np.int32).astype(np.int64)
    magnitude = [(8 * np.log2(1 + c)).astype(np.uint8).tobytes() for c in total.values()]
    yield pa.RecordBatch.from_pydict({"chunk": pa.array(total, pa.int32()), "counts": pa.array(magnitude, pa.binary())})


def _gram_counts(source: DataFrame, size: int) -> Broadcast:
    """How frequent the n-grams of each cell are, over all documents."""
    rows = (source.select("text").mapInArrow(_counted(size), "chunk int, counts binary")
            .repartition("chunk").mapInArrow(_added, "chunk int, counts binary").collect())
    table = np.zeros(CELLS, np.uint8).reshape(-1, _CHUNK)
    for row in rows:
        table[row.chunk] = np.frombuffer(row.counts, np.uint8)
    return source.sparkSession.sparkContext.broadcast(table.ravel())


def sketches(row: np.ndarray, gram: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sketches of sets of ``n`` n-grams each, as 64-bit words, and where each begins and ends.

    A set has about as many bits as n-grams: a power of two, 64 at least."""
    bits = np.int64(1) << np.log2(np.maximum(n, 64)).astype(np.int64)
    ends = np.concatenate([[0], np.cumsum(bits)])
    place = ends[row] + (gram & (bits[row] - 1).astype(np.uint64)).astype(np.int64)
    flipped = np.bincount(place, minlength=ends[-1]) & 1
    return np.packbits(flipped.astype(bool), bitorder="little").view("<i8"), ends // 64


def differing(a: Column, b: Column) -> Column:
    """In how many bits two sketches differ; the longer one is first folded to the length of the other."""
    width = F.least(F.size(a), F.size(b))

    def folded(sketch: Column, at: Column) -> Column:
        return F.aggregate(F.sequence(at, F.size(sketch) - 1, width), F.lit(0).cast("long"),
                           lambda x, i: x.bitwiseXOR(sketch[i]))

    return F.aggregate(F.sequence(F.lit(0), width - 1), F.lit(0),
                       lambda x, i: x + F.bit_count(folded(a, i).bitwiseXOR(folded(b, i))))


def _prefixes(size: int, percent: int, counts: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, row, gram in gram_sets(batch.column(1), size):
                n = np.bincount(row, minlength=b - a)
                start = np.cumsum(n) - n
                order = np.lexsort((gram, counts.value[_cell(gram)], row))
                # Of n ordered n-grams, a similar set holds one of the first so many.
                length = np.where(n > 0, n - -(-percent * n // 100) + 1, 0)
                place = np.arange(len(row)) - start[row]
                prefix = gram[order][place < length[row]]
                sketch, ends = sketches(row, gram, n)
                sums = np.concatenate([[np.uint64(0)], np.cumsum(gram)])
                mixed = np.concatenate([[np.uint64(0)], np.cumsum(mix(gram))])
                fixed = lambda values, ends, kind: pa.ListArray.from_arrays(
                    pa.array(ends.astype(np.int32)), pa.array(values.astype(kind)))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column(0).slice(a, b - a), "n": n,
                    "set_a": (sums[start + n] - sums[start]).view(np.int64),
                    "set_b": (mixed[start + n] - mixed[start]).view(np.int64),
                    "prefix": fixed(prefix.view(np.int64), np.concatenate([[0], np.cumsum(length)]), np.int64),
                    "sketch": fixed(sketch, ends, np.int64)})
    return run


def _wanted(ids: DataFrame) -> Broadcast:
    """A table of bits, of fixed size, in which the cell of every given id is set."""
    cell = _id_cell("doc_id") + 1
    rows = ids.groupBy(F.bitmap_bucket_number(cell).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(cell)).alias("bits")).collect()
    table = np.zeros((ID_CELLS >> 15, 1 << 12), np.uint8)
    for row in rows:
        table[row.bucket - 1] = np.frombuffer(row.bits, np.uint8)
    return ids.sparkSession.sparkContext.broadcast(table.ravel())


def _id_cell(doc_id: str):
    return F.pmod(F.xxhash64(doc_id), F.lit(ID_CELLS))


def _whole_sets(size: int, wanted: Broadcast):
    """Sets of the wanted documents, and of a few others whose ids share their cells."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell = batch.column(2).to_numpy()
            batch = batch.filter(pa.array(wanted.value[cell >> 3] >> (cell & 7) & 1 == 1))
            for a, b, row, gram in gram_sets(batch.column(1), size):
                ends = np.searchsorted(row, np.arange(b - a + 1)) * 8
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column(0).slice(a, b - a),
                    "grams": pa.Array.from_buffers(pa.binary(), b - a, [
                        None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(gram)])})
    return run


def _verified(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = []
            for left, right in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (left, right))
                both = len(np.intersect1d(x, y, assume_unique=True))
                similar.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select([0, 1]).filter(pa.array(similar, pa.bool_()))
    return run


def similar_documents(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", size: int = 5,
                      percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` (distinct n-grams) and ``component_id`` of every row of
    ``docs``: the smallest id reachable over pairs of documents whose sets of
    lower-cased (A-Z) ``size``-word n-grams have at least ``percent`` percent of their
    union in common.

    Null, empty and blank texts have no n-grams and are similar to nothing.  Rows
    without an id are returned without a component.  An id names one text; rows that
    repeat an id get the same result.  Other columns are not used.
    """
    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    sets = stored(source.mapInArrow(
        _prefixes(size, percent, _gram_counts(source, size)),
        "doc_id long, n long, set_a long, set_b long, prefix array<long>, sketch array<long>"), "gram-sets")
    known = sets.where("n > 0 AND doc_id IS NOT NULL")
    equal = ["n", "set_a", "set_b"]
    first = known.groupBy(*equal).agg(F.min("doc_id").alias("first_id"))
    distinct = stored(known.join(first.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
                      .dropDuplicates(["doc_id"]).drop("set_a", "set_b"), "gram-sets")

    grams = distinct.select("doc_id", "n", F.posexplode("prefix").alias("place", "gram"))
    hubs = grams.groupBy("gram").agg(F.min("doc_id").alias("hub"), F.min_by("n", "doc_id").alias("hub_n"),
                                     F.count("*").alias("docs")).where("docs > 1")
    shared = stored(grams.join(hubs.drop("docs"), "gram"), "shared-grams")
    sketched = distinct.select("doc_id", "n", "sketch")

    def side(table: DataFrame, name: str) -> DataFrame:
        return table.select(*[F.col(c).alias(name if c == "doc_id" else f"{c}_{name}") for c in table.columns])

    def links(pairs: DataFrame) -> DataFrame:
        """Of the pairs (a, b) of similar length, each once, those that are similar."""
        apart = differing(F.col("sketch_a"), F.col("sketch_b"))
        close = stored(pairs.join(side(sketched, "a"), "a").join(side(sketched, "b"), "b")
                       .where(apart * F.lit(100 + percent) <= F.lit(100 - percent) * (F.col("n_a") + F.col("n_b")))
                       .select("a", "b"), "candidate-pairs")
        # Sets are made where the texts are read, so no text is shuffled.
        needed = _wanted(close.select(F.explode(F.array("a", "b")).alias("doc_id")))
        whole = stored(source.where("doc_id IS NOT NULL").select("doc_id", "text", _id_cell("doc_id")).mapInArrow(
            _whole_sets(size, needed), "doc_id long, grams binary").dropDuplicates(["doc_id"]), "whole-sets")
        return (close.join(side(whole, "a"), "a").join(side(whole, "b"), "b")
                .select("a", "b", "grams_a", "grams_b").mapInArrow(_verified(percent), "a long, b long"))

    starred = stored(links(
        shared.where("doc_id != hub")
        .where(F.lit(100) * F.least("n", "hub_n") >= F.lit(percent) * F.greatest("n", "hub_n"))
        .select(F.col("hub").alias("a"), F.col("doc_id").alias("b")).distinct()), "links")
    groups = components(starred)
    placed = shared.drop("hub", "hub_n").join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id"))

    def may_agree(a: list[str], b: list[str]) -> Column:
        """Length and positional filter for a pair that shares a prefix n-gram, or for two groups of documents.

        ``a`` and ``b`` name the least and greatest length and the most n-grams from the shared one on.  If that is
        the first they share, they can share no more than those; if not, an earlier one brings the pair up."""
        (low_a, high_a, left_a), (low_b, high_b, left_b) = ([F.col(c) for c in names] for names in (a, b))
        return ((F.lit(100) * high_b >= F.lit(percent) * low_a) & (F.lit(100) * high_a >= F.lit(percent) * low_b)
                & (F.least(left_a, left_b) * F.lit(100 + percent) >= F.lit(percent) * (low_a + low_b)))

    # Groups that share a prefix n-gram, then their documents that do.
    placed = placed.select("gram", "component", "doc_id", "n", (F.col("n") - F.col("place")).alias("left"))
    per_gram = placed.groupBy("gram", "component").agg(F.min("n").alias("low"), F.max("n").alias("high"),
                                                       F.max("left").alias("most"))
    group_a, group_b = (["low_" + x, "high_" + x, "most_" + x] for x in "ab")
    one_a, one_b = (["n_" + x, "n_" + x, "left_" + x] for x in "ab")
    groups_a, groups_b = side(per_gram, "a"), side(per_gram, "b")
    apart = stored(groups_a.join(groups_b, (F.col("gram_a") == F.col("gram_b")) & (F.col("component_a") < F.col("component_b"))
                                 & may_agree(group_a, group_b))
                   .select(F.col("gram_a").alias("gram"), "component_a", "component_b", *group_b), "groups-apart")
    left, right = (side(placed, x).withColumnRenamed(f"gram_{x}", f"at_{x}").withColumnRenamed(f"component_{x}", f"in_{x}")
                   for x in "ab")
    rest = (apart.join(left, (F.col("gram") == F.col("at_a")) & (F.col("component_a") == F.col("in_a"))
                       & may_agree(one_a, group_b))
            .join(right, (F.col("gram") == F.col("at_b")) & (F.col("component_b") == F.col("in_b")) & may_agree(one_a, one_b))
            .select("a", "b").distinct())
    groups = components(starred.unionByName(links(rest)))
    members = (known.select("doc_id", *equal).distinct().join(first, equal)
               .join(groups, F.col("first_id") == F.col("node"), "left")
               .select("doc_id", F.coalesce("component", "first_id").alias("component_id")))
    return sets.select("doc_id", F.col("n").alias("n_shingles")).join(members, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_groups(spark, base_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word n-grams."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    return similar_documents(docs, size=3, percent=90)
