"""The trie of conversation beginnings, with totals of every subtree.

A node is a distinct sequence of first turns.  Its totals say how many conversations share
it, how many ways they go on, and how many bytes of text a cache of shared beginnings
would save there and below.

Distinct conversations are sorted, so conversations with the same beginning lie next to
each other and equal ranges of them make shards, whatever a beginning's share of all rows.  A
shard knows all below a node, unless the node lies on the path of the shard's first or last
conversation.  Those are its roots.  Totals are passed forward in time: nodes are taken
from the deepest level up, and each sends its totals to its parent through a priority queue that
spills to disk.  The same is then done across the roots of all shards, which number at most
two paths a shard.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import pickle
import tempfile
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affil.llm.tables import batches_of, rows_of, stored
from affil.session import broadcast_within_limit

# A turn's code: the first half of the SHA-256 of role and text, and the text's UTF-8 bytes.
_HASH, CODE = 32, 40


def turn_codes(conversations: DataFrame) -> DataFrame:
    """``conv_id`` and ``turns``, the codes of its turns in order, from a table with a row per turn.

    A null turn comes first, a null role or text is empty.  Rows of the same turn are ordered by
    role and the text's first 32 characters, then by their codes; repeated rows are turns of their own.
    Rows without ``conv_id`` belong to no conversation.  A conversation's codes make one row.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    code = F.concat(F.left(F.sha2(F.concat_ws("\n", F.length(role), role, text), 256), F.lit(_HASH)),
                    F.lpad(F.lower(F.hex(F.octet_length(text))), CODE - _HASH, "0"))
    turn = F.struct(F.col("turn"), role.alias("role"), F.left(text, F.lit(32)).alias("start"), code.alias("code"))
    return (conversations.where("conv_id IS NOT NULL").groupBy(F.col("conv_id").cast("long").alias("conv_id"))
            .agg(F.array_sort(F.collect_list(turn)).alias("turns"))
            .select("conv_id", F.transform("turns", lambda t: t["code"]).alias("turns")))


class SpillingQueue:
    """A priority queue of tuples that keeps at most ``limit`` of them in memory."""

    def __init__(self, limit: int = 1 << 18):
        self.limit, self.items, self.runs = limit, [], []

    def push(self, item: tuple) -> None:
        heapq.heappush(self.items, item)
        if len(self.items) > self.limit:
            run = self._written(sorted(self.items))
            heapq.heappush(self.runs, (next(run), len(self.runs), run))
            self.items = []

    @staticmethod
    def _written(items: list) -> Iterator[tuple]:
        """``items`` from a file in the task's own scratch folder, which ends with the last of them."""
        scratch = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0]
        file = tempfile.TemporaryFile(dir=scratch if os.path.isdir(scratch) else None)
        blocks = range(0, len(items), 1024)
        for a in blocks:
            pickle.dump(items[a:a + 1024], file)
        file.seek(0)

        def read():
            with file:
                for _ in blocks:
                    yield from pickle.load(file)
        return read()

    def take(self, *key) -> Iterator[tuple]:
        """Removes all items up to those that start with ``key`` and returns the latter."""
        while True:
            spilled = bool(self.runs) and (not self.items or self.runs[0][0] < self.items[0])
            first = self.runs[0][0] if spilled else self.items[0] if self.items else None
            if first is None or first[:len(key)] > key:
                return
            if spilled:
                _, number, run = self.runs[0]
                if (following := next(run, None)) is None:
                    heapq.heappop(self.runs)
                else:
                    heapq.heapreplace(self.runs, (following, number, run))
            else:
                heapq.heappop(self.items)
            if first[:len(key)] == key:
                yield first


_NODE = pa.schema([
    ("node", pa.string()), ("parent", pa.string()), ("depth", pa.int64()), ("is_root", pa.bool_()), ("bytes", pa.int64()),
    ("conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()),
    ("saved_tokens", pa.int64()), ("parent_conv_id", pa.int64())])
_NODE_DDL = ("node string, parent string, depth long, is_root boolean, bytes long, conv_id long, n_convs long, "
             "n_children long, n_leaves long, saved_tokens long, parent_conv_id long")


def _new_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of one shard's sorted conversations, each with those that end there."""
    def nodes():
        path: list[list] = []   # the nodes of the current conversation, from the textless one on
        last = ""
        for turns, conv_id, ends in rows_of(batches):
            first, shared = not path, 0
            while shared < len(path) - 1 and turns.startswith(last[CODE * shared:CODE * (shared + 1)], CODE * shared):
                shared += 1
            while len(path) > shared + 1:
                yield path.pop()[:-1]
            state = path[-1][-1].copy() if path else hashlib.sha256()
            for depth in range(len(path), len(turns) // CODE + 1):
                code = turns[CODE * (depth - 1):CODE * depth] if depth else ""
                state.update(code.encode())
                path.append([state.hexdigest(), path[-1][0] if path else None, depth, first, int(code[_HASH:] or "0", 16),
                             None, 0, 0, 0, 0, None, state.copy()])
            path[-1][5:7], last = [conv_id, ends], turns
        for node in path:
            node[3] = True
            yield node[:-1]
    return batches_of(nodes(), _NODE)


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Totals of all nodes of a shard, which come by falling depth; roots stay open and send nothing."""
    def nodes():
        queue = SpillingQueue()
        for node, parent, depth, is_root, size, conv_id, members, children, leaves, saved, _ in rows_of(batches):
            for *_, first, convs, below, spared in queue.take(-depth, node):
                conv_id = first if conv_id is None else min(conv_id, first)
                members, children, leaves, saved = members + convs, children + 1, leaves + below, saved + spared
            if not is_root:
                leaves, saved = leaves or 1, saved + (members - 1) * size
                if parent is not None:
                    queue.push((1 - depth, parent, node, conv_id, members, leaves, saved))
            yield node, parent, depth, is_root, size, conv_id, members, children, leaves, saved, None
    return batches_of(nodes(), _NODE)


def _name_parents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gives each node its parent's ``conv_id``; nodes come by rising depth and parent."""
    def nodes():
        queue, parent, above = SpillingQueue(), None, None
        for row in rows_of(batches):
            if row[1] != parent:
                parent, above = row[1], None
                for _, _, above in queue.take(row[2], parent):
                    pass
            if not row[3] and row[7]:
                queue.push((row[2] + 1, row[0], row[5]))
            yield *row[:-1], above
    return batches_of(nodes(), _NODE)


def _totals(nodes: DataFrame) -> DataFrame:
    """Both passes over the nodes of each partition; Spark's sort spills as well."""
    summed = nodes.sortWithinPartitions(F.desc("depth"), "node").mapInArrow(_add_up, _NODE_DDL)
    return summed.sortWithinPartitions("depth", "parent").mapInArrow(_name_parents, _NODE_DDL)


def prefix_trie(chats: DataFrame) -> DataFrame:
    """All nodes of the trie of ``chats`` (``conv_id``, ``turns`` as ``turn_codes`` gives them).

    ``node`` identifies the sequence of turns and ``parent`` the one without its last turn (null at the
    textless root, which every conversation belongs to).  ``conv_id`` is the smallest member.
    ``n_leaves`` counts the childless nodes of the subtree, and ``saved_tokens`` adds up, over the subtree,
    each node's members but one times the bytes of its last text.  No conversations give no nodes.
    """
    sequences = stored(
        chats.groupBy(F.array_join(F.coalesce("turns", F.array().cast("array<string>")), "").alias("turns"))
        .agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("ends")), "distinct-conversations")
    shards = sequences.repartitionByRange("turns").sortWithinPartitions("turns")
    nodes = stored(_totals(shards.mapInArrow(_new_nodes, _NODE_DDL)), "trie-shards")

    # A root has a copy in each shard that it spans.
    roots = (nodes.where("is_root").groupBy("node", "parent", "depth", F.lit(False).alias("is_root"), "bytes")
             .agg(F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in (
                 "n_convs", "n_children", "n_leaves", "saved_tokens")], F.lit(None).cast("long").alias("parent_conv_id")))
    roots = stored(_totals(roots.repartition(1)), "trie-roots")
    names = roots.select(F.col("node").alias("parent"), F.col("conv_id").alias("_above"))
    rest = nodes.where("NOT is_root").join(broadcast_within_limit(names, 256 * names.count()), "parent", "left")
    return (rest.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "_above")).select(roots.columns)
            .unionByName(roots).drop("is_root", "bytes"))


def endings(chats: DataFrame) -> DataFrame:
    """``node`` and ``ends_sha256``, the digest of the rising, comma-joined ids of the conversations that end there.

    The ids are joined range by range first, so the task that has to hash those of a very common
    conversation reads a few long strings.
    """
    def joined(batches):
        def pieces():
            for node, group in groupby(rows_of(batches), key=itemgetter(0)):
                ids = (i for _, i in group)
                while block := list(islice(ids, 1 << 16)):
                    yield node, block[0], ",".join(map(str, block))
        return batches_of(pieces(), pa.schema([("node", pa.string()), ("first", pa.int64()), ("ids", pa.string())]))

    def hashed(batches):
        def digests():
            for node, group in groupby(rows_of(batches), key=itemgetter(0)):
                state = hashlib.sha256(next(group)[2].encode())
                for _, _, ids in group:
                    state.update(f",{ids}".encode())
                yield node, state.hexdigest()
        return batches_of(digests(), pa.schema([("node", pa.string()), ("ends_sha256", pa.string())]))

    ends = chats.select(F.sha2(F.array_join("turns", ""), 256).alias("node"), "conv_id")
    pieces = ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
    return (pieces.mapInArrow(joined, "node string, first long, ids string").repartition("node")
            .sortWithinPartitions("node", "first").mapInArrow(hashed, "node string, ends_sha256 string"))


def trie_report(chats: DataFrame) -> DataFrame:
    """The trie's nodes by ``conv_id`` and ``depth``, with the digest of the conversations that end at each."""
    nodes = prefix_trie(chats).join(endings(chats), "node", "left")
    return nodes.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
