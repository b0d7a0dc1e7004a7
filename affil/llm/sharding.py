"""Sharding of documents by size, copies of a text always together.

Texts are dealt to a fixed number of ordered buckets by their hash, so equal texts
share a bucket and a bucket is never split.  A bucket larger than an equal share,
as a text with very many copies makes it, is a shard of its own.  The other shards are
contiguous runs of the other buckets whose largest is as small as possible: a binary
search finds the least capacity with which filling shards greedily needs no more than
the wanted number.

Only the buckets' sizes reach the driver, a table of fixed length at any scale.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from affil.llm.tables import stored

# Rows that one task numbers within a shard.
SLOT_ROWS = 1 << 18


def least_capacity_cuts(sizes: list[int], shards: int) -> list[int]:
    """Where each of the ``shards`` contiguous runs of ``sizes`` ends, so that the
    largest sum of a run is as small as it can be."""
    ends = [0, *accumulate(sizes)]

    def filled(capacity: int) -> list[int]:
        cuts = [0]
        while cuts[-1] < len(sizes) and len(cuts) <= shards:
            cuts.append(bisect_right(ends, ends[cuts[-1]] + capacity) - 1)
        return cuts[1:]

    low, high = max(sizes, default=0), ends[-1]
    while low < high:
        middle = (low + high) // 2
        if (cuts := filled(middle)) and cuts[-1] == len(sizes):
            high = middle
        else:
            low = middle + 1
    cuts = filled(low)
    return cuts + [len(sizes)] * (shards - len(cuts))


def shards_of(sizes: list[int], shards: int) -> list[int]:
    """The shard of each bucket.  Buckets larger than an equal share of what the shards
    before them leave come first, one to a shard, so that they do not set the capacity
    of the others."""
    shard_of, alone, left = [0] * len(sizes), 0, sum(sizes)
    order = sorted(range(len(sizes)), key=lambda i: -sizes[i])
    while alone < len(order) and sizes[order[alone]] * (shards - alone) > left:
        shard_of[order[alone]] = alone
        left -= sizes[order[alone]]
        alone += 1
    others = sorted(order[alone:])
    start = 0
    for shard, end in enumerate(least_capacity_cuts([sizes[i] for i in others], shards - alone), alone):
        for i in others[start:end]:
            shard_of[i] = shard
        start = end
    return shard_of


def shard_documents(docs: DataFrame, shards: int = 24, text: str = "text", doc_id: str = "doc_id",
                    buckets: int = 65536) -> DataFrame:
    """``doc_id``, ``size`` (UTF-8 bytes and 8 for the row), ``text_crc32``, ``shard`` from
    0 and ``slot`` (gapless from 0 in each shard) of every row of ``docs``.

    Shard sizes are nearly equal, except that a text whose copies exceed an equal share
    fills a larger shard alone; the others share the rest equally.  A null text counts as an empty one.
    Repeated rows and rows without an id are placed like others; other columns
    are not used.
    """
    words = F.coalesce(F.col(text), F.lit(""))
    rows = stored(docs.select(
        F.col(doc_id).cast("long").alias("doc_id"),
        (F.octet_length(words) + F.lit(8)).cast("long").alias("size"),
        F.crc32(words.cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64(words), F.lit(buckets)).cast("int").alias("bucket")), "document-sizes")
    groups = rows.groupBy("bucket").agg(F.sum("size").alias("size"), F.count("*").alias("rows")
                                        ).orderBy("bucket").collect()
    plan = [(g["bucket"], shard, -(-g["rows"] // SLOT_ROWS))
            for g, shard in zip(groups, shards_of([g["size"] for g in groups], shards))]
    plan = docs.sparkSession.createDataFrame(plan, "bucket int, shard int, parts int")
    # At most `buckets` rows of 12 bytes.
    placed = rows.join(F.broadcast(plan), "bucket").withColumn(
        "part", F.pmod(F.xxhash64("doc_id", "size"), "parts"))
    part = Window.partitionBy("shard", "bucket", "part")
    before = (placed.groupBy("shard", "bucket", "part").agg(F.count("*").alias("rows"))
              .withColumn("before", F.sum("rows").over(
                  Window.partitionBy("shard").orderBy("bucket", "part")) - F.col("rows")).drop("rows"))
    return (placed.withColumn("place", F.row_number().over(part.orderBy("doc_id", "text_crc32")) - 1)
            .join(before, ["shard", "bucket", "part"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("place")).alias("slot")))


def sharded_documents(spark, base_dir: str) -> DataFrame:
    """The shard of every document, out of 24 of nearly equal bytes."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    return shard_documents(docs).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
