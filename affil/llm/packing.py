"""Packing of tokenised documents into training sequences of a fixed length.

Documents keep their order.  The stream of their tokens is cut into windows of
at most ``length`` tokens; a cut may fall at the end of a document or, for a
penalty, at the end of a sentence.  Dynamic programming finds the cuts with the
least padding plus penalties: the best way to end a window at one boundary
extends the best of the boundaries up to ``length`` tokens before it, which a
monotone queue yields in constant time per boundary.

Each scan partition packs its own documents, so no text is shuffled, and holds a
few hundred windows at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affil.llm.bpe import encoder, tokenizer_file

# Tokens held before their cuts are decided.
BLOCK_TOKENS = 1 << 20
# Sentences shorter than this many tokens may be joined to the next one.
GRAIN = 16

PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
          "sequence_id long, offset long")


def best_cuts(at: list[int], penalty: list[int], length: int, closed: bool) -> list[int]:
    """Positions where windows end, out of the ascending boundaries ``at``.

    ``penalty`` is what a cut costs there, in tokens of padding.  The last
    boundary is always a cut if ``closed``; otherwise the tokens after the last
    cut stay open for what follows.  Neighbouring boundaries lie at most
    ``length`` apart, the first at most that far from 0.
    """
    at, penalty = [0, *at], [0, *penalty]
    cost, previous = [0] * len(at), [0] * len(at)
    queue, head = [0], 0      # indices whose cost + position ascends
    value = [0] * len(at)
    for j in range(1, len(at)):
        here = at[j]
        while here - at[queue[head]] > length:
            head += 1
        i = queue[head]
        previous[j] = i
        cost[j] = total = value[i] + length - here + penalty[j]
        value[j] = total = total + here
        while len(queue) > head and value[queue[-1]] >= total:
            queue.pop()
        queue.append(j)
    last = len(at) - 1
    if not closed:
        end, j = at[-1], last
        while j and end - at[j - 1] < length:
            j -= 1
            # What is left over costs nothing yet.
            if value[j] < value[last]:
                last = j
    cuts = []
    while last:
        cuts.append(at[last])
        last = previous[last]
    return cuts[::-1]


def _boundaries(ids: np.ndarray, ends: np.ndarray, is_end: np.ndarray, length: int, penalty: int):
    """Where windows may end, with the cost of each cut; ``ends``: of documents."""
    sentence = np.flatnonzero(is_end[np.minimum(ids, len(is_end) - 1)]) + 1
    if len(sentence):
        sentence = sentence[np.append(sentence[1:] // GRAIN != sentence[:-1] // GRAIN, True)]
    at = np.union1d(sentence, [*ends, len(ids)])
    # Where no sentence ends for a whole window, any place may be cut.
    before = np.concatenate([[0], at[:-1]])
    gaps = np.flatnonzero(at - before > length)
    if len(gaps):
        step = max(1, length // 16)
        forced = np.concatenate([np.arange(before[g] + step, at[g], step) for g in gaps])
        at = np.union1d(at, forced)
    cost = np.where(np.isin(at, ends), 0, np.where(np.isin(at, sentence), penalty, 4 * penalty))
    return at.tolist(), cost.tolist()


def _packer(path: str, length: int, end_id: int, penalty: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(path)
        is_end = coder.sentence_ends()
        end = np.array([end_id], "<u4").tobytes()
        sequence = TaskContext.get().partitionId() << 33
        docs: list[tuple[int | None, int, bytes, int]] = []   # id, ids before, ids, all ids
        held = 0

        def packed(closed: bool) -> pa.RecordBatch:
            nonlocal docs, held, sequence
            body = b"".join(d[2] for d in docs)
            ids = np.frombuffer(body, "<u4")
            ends = np.cumsum([len(d[2]) // 4 for d in docs])
            whole = ends[[d[1] + len(d[2]) // 4 == d[3] for d in docs]]
            cuts = best_cuts(*_boundaries(ids, whole, is_end, length, penalty), length, closed)
            if closed:
                # The last window isn't padded but split at powers of two.
                low = cuts[-2] if len(cuts) > 1 else 0
                rest = (cuts.pop() - low) if cuts else 0
                while rest:
                    part = 1 << (rest.bit_length() - 1) if rest < length else length
                    low, rest = low + part, rest - part
                    cuts.append(low)
            bounds = np.concatenate([[0], cuts]).astype(np.int64)
            first = ends - [len(d[2]) // 4 for d in docs]
            edges = np.union1d(bounds, ends[ends <= bounds[-1]])
            low, high = edges[:-1], edges[1:]
            row = np.searchsorted(ends, low, side="right")
            window = np.searchsorted(bounds, low, side="right") - 1
            out = pa.RecordBatch.from_pydict({
                "doc_id": pa.array([docs[r][0] for r in row], pa.int64()),
                "start": low - first[row] + np.array([d[1] for d in docs], np.int64)[row],
                "length": high - low,
                "ids": pa.array([body[4 * a:4 * b] for a, b in zip(low, high)], pa.binary()),
                "doc_tokens": np.array([d[3] for d in docs], np.int64)[row],
                "sequence_id": window + sequence, "offset": low - bounds[window]})
            sequence += len(bounds) - 1
            done = int(bounds[-1])
            docs = [(d, s + max(0, done - a), x[4 * max(0, done - a):], n)
                    for (d, s, x, n), a, b in zip(docs, first.tolist(), ends.tolist()) if b > done]
            held -= done
            return out

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = coder.ids(text.as_py()) + end
                n = len(ids) // 4
                for a in range(0, n, BLOCK_TOKENS):
                    part = ids[4 * a:4 * (a + BLOCK_TOKENS)]
                    docs.append((doc_id, a, part, n))
                    held += len(part) // 4
                    if held >= BLOCK_TOKENS:
                        yield packed(False)
        if docs:
            yield packed(True)
    return run


def pack_documents(docs: DataFrame, tokenizer: str, text: str = "text", doc_id: str = "doc_id",
                   length: int = 4096, end_id: int = 2, penalty: int = 32) -> DataFrame:
    """The pieces of documents that fill sequences of at most ``length`` tokens.

    A document is its text's token ids followed by ``end_id``; a null or empty
    text is that id alone.  Each id lies in exactly one piece: ``ids`` (unsigned
    little-endian 32-bit), ``start`` (the document's ids before it), ``length``,
    ``doc_tokens`` (of the whole document), and its place: ``sequence_id`` and
    ``offset``.  ``penalty`` is the padding worth accepting to spare a document
    from being cut at a sentence.  The last window of a partition is split into
    sequences with a power of two of tokens each, which need no padding.  Every
    row is packed, repeated rows and rows without an id too; other columns are
    not used.
    """
    return docs.select(F.col(doc_id).cast("long"), F.col(text)).mapInArrow(
        _packer(tokenizer, length, end_id, penalty), PIECES)


def packed_documents(spark, base_dir: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 4096 tokens."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset")
