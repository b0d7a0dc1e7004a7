"""A quality score learned from preferences between documents.

Every pair of a good and a bad labelled document is a preference.  The
Bradley-Terry model gives each document a strength, here a linear function of its
features, and the odds of preferring one to another are the exponential of the
difference of strengths; so logistic loss on feature differences learns the
weights.  Strengths rank documents; the quantile that leaves as many training
documents above it as are labelled good turns them into a decision.

All pairs of all labelled documents count.  They need not be listed: what a document
adds to the loss and its slope depends on its own strength and on how the strengths
of the other kind are spread, so counts of strengths on a fine grid stand for them.

Features describe how a text is written, not what or where it is from: how often
each byte occurs and which kinds of characters follow each other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affil.llm.strings import buffer_of, slices
from affil.llm.tables import stored
from affil.session import broadcast_within_limit

SLICE_BYTES = 2 << 20

# Bytes of one label in a broadcast table, with its row's overhead.
LABEL_ROW_BYTES = 64

# Kinds of characters: each listed symbol is its own, others go by group.
_SYMBOLS = b" \n.,!?'\"-|#$%&*<>/:;()@_="
_KIND = np.zeros(256, np.int64)
_KIND[0x80:] = 1
for _i, _group in enumerate([b"aeiou", b"bcdfghjklmnpqrstvwxyz", b"AEIOUBCDFGHJKLMNPQRSTVWXYZ", b"0123456789",
                             *(bytes([s]) for s in _SYMBOLS)]):
    _KIND[list(_group)] = _i + 2
KINDS = int(_KIND.max()) + 1
FEATURES = 256 + KINDS * KINDS + 2


def features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row per text: shares of bytes and of pairs of kinds, and its length."""
    rows, sizes = len(offsets) - 1, np.diff(offsets)
    row = np.repeat(np.arange(rows), sizes)
    bytes_ = np.bincount(row * 256 + data, minlength=rows * 256).reshape(rows, 256)
    kind = _KIND[data]
    within = row[1:] == row[:-1]
    pairs = (row[1:] * KINDS + kind[:-1]) * KINDS + kind[1:]
    pairs = np.bincount(pairs[within], minlength=rows * KINDS**2).reshape(rows, KINDS**2)
    share = np.sqrt(np.hstack([bytes_, pairs]) / np.maximum(sizes, 1)[:, None])
    return np.column_stack([share, np.log1p(sizes) / 10, sizes == 0]).astype(np.float32)


def _featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = buffer_of(batch.column(1))
        for a, b in slices(offsets, SLICE_BYTES):
            for c in range(a, b, 1024):
                d = min(b, c + 1024)
                found = features(data[offsets[c]:offsets[d]], offsets[c:d + 1] - offsets[c])
                yield pa.RecordBatch.from_pydict({
                    "label": batch.column(0).slice(c, d - c),
                    "features": pa.array([f.tobytes() for f in found], pa.binary())})


@dataclass(frozen=True)
class Ranking:
    """Weights of the features, and the strength that parts good from bad."""
    weights: np.ndarray
    threshold: float
    scale: float

    def scores(self, x: np.ndarray) -> np.ndarray:
        z = (x.astype(np.float64) @ self.weights - self.threshold) / self.scale
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


# Strengths are counted in cells of this width, from -REACH to REACH around the mean document.  Preferences between
# documents further apart are as good as certain.
REACH, CELLS = 32.0, 2048
_WIDTH = 2 * REACH / CELLS
_APART = np.arange(1 - CELLS, CELLS) * _WIDTH
_LOSS, _DOUBT = np.logaddexp(0, _APART), 1 / (1 + np.exp(-_APART))

# Lengths tried along each direction.
_STRIDES = np.array([4, 2, 1, 0.5, 0.25, 0.0625])


def _cells(strength: np.ndarray) -> np.ndarray:
    return np.clip((strength + REACH) / _WIDTH, 0, CELLS - 1).astype(np.int64)


def _moments(x: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Documents, good ones, and the sum and sum of squares of every feature."""
    x = x.astype(np.float64)
    return np.concatenate([[len(x), good.sum()], x.sum(0), (x * x).sum(0)])


def _spread(choices: np.ndarray, centres: np.ndarray):
    """Counts documents by choice of weights, kind (bad, good) and cell of their strength."""
    def run(x: np.ndarray, good: np.ndarray) -> np.ndarray:
        cells = _cells(x @ choices.T - centres)
        place = (np.arange(len(choices)) * 2 + good[:, None]) * CELLS + cells
        return np.bincount(place.ravel(), minlength=len(choices) * 2 * CELLS).astype(np.float64)
    return run


def _slope(weights: np.ndarray, centre: float, pull: np.ndarray):
    """Sums the features, each document weighted by the ``pull`` of its kind and cell."""
    def run(x: np.ndarray, good: np.ndarray) -> np.ndarray:
        return pull[good.astype(np.int64), _cells(x @ weights - centre)] @ x
    return run


def _direction(slope: np.ndarray, past: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The limited-memory BFGS direction, from the last changes of weights and slope."""
    d, used = -slope, []
    for moved, turned in reversed(past):
        a = (moved @ d) / (moved @ turned)
        d = d - a * turned
        used.append(a)
    if past:
        moved, turned = past[-1]
        d = d * (moved @ turned) / (turned @ turned)
    for (moved, turned), a in zip(past, reversed(used)):
        d = d + moved * (a - (turned @ d) / (moved @ turned))
    return d


def learn_ranking(total: Callable, steps: int = 40, penalty: float = 1e-3, enough: float = 1e-2) -> Ranking:
    """Learn from all pairs of a good and a bad document.  Without both kinds
    there is no preference, and all documents get the score of the only kind.

    ``total(f)`` is the sum of ``f(x, good)`` over all parts of the documents, whose features are the
    rows of ``x``.  It is asked twice a step, until the loss falls by less than the share ``enough``.
    """
    moments = total(_moments)
    n, winners = moments[:2]
    losers, width = n - winners, (len(moments) - 2) // 2
    if not winners or not losers:
        return Ranking(np.zeros(width), -1.0 if winners or not losers else 1.0, 1.0)
    mean = moments[2:2 + width] / n
    # Weights are learned for features of equal spread; ones that hardly vary stay small.
    unit = 1 / (np.sqrt(np.maximum(moments[2 + width:] / n - mean**2, 0)) + 1e-2)
    weights, past, before = np.zeros(width), [], None
    spread, loss = None, np.log(2)
    for _ in range(steps):
        if spread is None:
            spread = np.zeros((2, CELLS))
            spread[:, _cells(np.zeros(1))] = [[losers], [winners]]
        # How often a document of each cell loses to the bad, or as a bad one beats the good.
        pull = np.stack([np.convolve(spread[1], _DOUBT)[CELLS - 1:2 * CELLS - 1] / winners / losers,
                         -np.convolve(spread[0], _DOUBT[::-1])[CELLS - 1:2 * CELLS - 1] / losers / winners])
        slope = total(_slope(weights * unit, mean @ (weights * unit), pull)) * unit + penalty * weights
        if before is not None and (weights - before[0]) @ (slope - before[1]) > 0:
            past = [*past[-9:], (weights - before[0], slope - before[1])]
        before = weights, slope
        direction = _direction(slope, past)
        if not past:
            direction /= max(np.linalg.norm(direction), 1e-12)
        tried = weights + _STRIDES[:, None] * direction
        spreads = total(_spread(tried * unit, tried * unit @ mean)).reshape(-1, 2, CELLS)
        losses = [np.convolve(bad, _LOSS[::-1])[CELLS - 1:2 * CELLS - 1] @ good / winners / losers + penalty / 2 * w @ w
                  for (bad, good), w in zip(spreads, tried)]
        best = int(np.argmin(losses))
        if losses[best] >= loss:
            break
        fell, loss = loss - losses[best], losses[best]
        weights, spread = tried[best], spreads[best]
        if fell < enough * loss:
            break
    counts, middle = spread.sum(0), (np.arange(CELLS) + 0.5) * _WIDTH - REACH
    threshold = np.interp(losers, np.concatenate([[0], np.cumsum(counts)]), np.arange(CELLS + 1) * _WIDTH - REACH)
    deviation = np.sqrt(max(counts @ middle**2 / n - (counts @ middle / n)**2, 0))
    return Ranking(weights * unit, float(threshold + mean @ (weights * unit)), max(float(deviation) / 4, 1e-9))


def fit_ranking(x: np.ndarray, good: np.ndarray, **options) -> Ranking:
    """``learn_ranking`` from documents that are all at hand."""
    return learn_ranking(lambda f: f(x, good), **options)


def _total_of(train: DataFrame) -> Callable:
    """Sums over stored rows of ``label`` and ``features``; one row comes back from each task."""
    def total(f: Callable) -> np.ndarray:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = f(np.empty((0, FEATURES), np.float32), np.empty(0, bool))
            for batch in batches:
                x = buffer_of(batch.column(1))[0].view(np.float32).reshape(-1, FEATURES)
                good = batch.column(0).to_numpy() == 1
                for a in range(0, len(x), 1024):
                    found = found + f(x[a:a + 1024], good[a:a + 1024])
            yield pa.RecordBatch.from_pydict({"sums": pa.array([found.tobytes()], pa.binary())})
        parts = [np.frombuffer(r.sums, np.float64) for r in train.mapInArrow(run, "sums binary").collect()]
        return np.sum(parts, 0) if parts else f(np.empty((0, FEATURES), np.float32), np.empty(0, bool))
    return total


def _scored(ranking: Ranking):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_columns - 1
            data, offsets = buffer_of(batch.column(n))
            found = [np.empty(0)]
            for a, b in slices(offsets, SLICE_BYTES):
                for c in range(a, b, 1024):
                    d = min(b, c + 1024)
                    found.append(ranking.scores(features(data[offsets[c]:offsets[d]], offsets[c:d + 1] - offsets[c])))
            yield pa.RecordBatch.from_arrays([*batch.columns[:n], pa.array(np.concatenate(found))],
                                             names=[*batch.schema.names[:n], "score"])
    return run


def rank_quality(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id",
                 label: str = "quality") -> DataFrame:
    """Every row of ``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on).

    The model is fitted on all rows of ``labels`` (``doc_id``, ``label`` 1 for good or 0 for
    bad) that have a document; rows with a null are not used.  Only the text is read.  Null and empty texts get the score learned for
    empty ones.  Repeated rows are scored each.  Input columns named like a result
    column are replaced.
    """
    known = labels.select(F.col(doc_id).alias("key"), F.col(label).cast("int").alias("label")).where(
        "key IS NOT NULL AND label IN (0, 1)")
    known = broadcast_within_limit(known, known.count() * LABEL_ROW_BYTES)
    train = docs.select(F.col(doc_id).alias("key"), F.col(text).alias("text")).join(known, "key")
    train = stored(train.select("label", "text").mapInArrow(_featured, "label int, features binary"), "quality-features")
    ranking = learn_ranking(_total_of(train))
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("score", "predicted")]
    source = docs.select(F.struct(*others).alias("row"), F.col(text).alias("text"))
    schema = f"row {source.schema['row'].dataType.simpleString()}, score double"
    return source.mapInArrow(_scored(ranking), schema).select(
        "row.*", "score", F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"))


def document_ranking(spark, base_dir: str) -> DataFrame:
    """The quality score of every document; a third of the labels is held out."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{base_dir}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    return rank_quality(docs, labels.where(~held_out)).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted")
