"""Rules that reject repetitive documents.

Repetition is measured exactly, on whole texts, by a suffix array over words.
Neighbours in suffix order share the longest prefixes, so the longest common
prefix of a suffix with its neighbours is the longest passage from there that
occurs again in the text: a maximal repeat.  The union of these passages gives the
part of the text that is said more than once; rules limit that part and the
longest single repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affil.llm.strings import Substrings, Words, buffer_of, mix, slices

# A slice takes about sixty times its size in memory, which a Python worker may keep afterwards.
SLICE_BYTES = 1 << 19

# Shortest repeat that counts, in words: common phrases are shorter.
REPEAT_WORDS = 5

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "repeat_chars",
            "longest_repeat_words"]


def repeated(keys: np.ndarray) -> np.ndarray:
    """Whether each key occurs more than once."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    found = np.zeros(len(keys), bool)
    found[order[1:][same]] = found[order[:-1][same]] = True
    return found


def longest_repeats(at: np.ndarray, symbols: np.ndarray, follows: np.ndarray) -> np.ndarray:
    """For each suffix, how many symbols it shares at most with another one.

    ``symbols`` are those at the ascending positions ``at``; ``follows`` tells
    whether a suffix goes on at the next position.  Elsewhere a suffix ends, unlike
    any other.  The suffix array is built by doubling the ranked prefix; the ranks
    of all lengths then give the common prefix of neighbours.
    """
    n = len(at)
    run = np.cumsum(~np.concatenate([[False], follows[:-1]]))     # positions that follow each other
    end = np.searchsorted(run, run, side="right")
    rank = np.unique(symbols, return_inverse=True)[1]
    levels, size, here = [rank], 1, np.arange(n)
    while rank.max(initial=0) < n - 1:
        ahead = here + size
        second = np.where(ahead < end, rank[np.minimum(ahead, n - 1)], -1 - here)
        order = np.lexsort((second, rank))
        new = (rank[order[1:]] != rank[order[:-1]]) | (second[order[1:]] != second[order[:-1]])
        rank = np.empty(n, np.int64)
        rank[order] = np.concatenate([[0], np.cumsum(new)])
        levels.append(rank)
        size *= 2
    order = np.argsort(rank)
    a, b = order[:-1].copy(), order[1:].copy()
    common = np.zeros(max(0, n - 1), np.int64)
    open_ = np.ones(len(common), bool)
    for level in range(len(levels) - 1, -1, -1):
        same = open_ & (levels[level][np.minimum(a, n - 1)] == levels[level][np.minimum(b, n - 1)])
        common[same] += 1 << level
        ended = same & ((a + (1 << level) >= end[np.minimum(a, n - 1)]) | (b + (1 << level) >= end[np.minimum(b, n - 1)]))
        a[same] += 1 << level
        b[same] += 1 << level
        open_ &= ~ended
    longest = np.zeros(n, np.int64)
    longest[order[:-1]] = common
    longest[order[1:]] = np.maximum(longest[order[1:]], common)
    return longest


def measures(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """The measures of every text of a slice."""
    rows = len(offsets) - 1
    words, text = Words(data, offsets), Substrings(data)
    row_of = np.repeat(np.arange(rows), np.diff(offsets))
    total = lambda row, weights=None: np.bincount(row, weights, minlength=rows).astype(np.int64)
    starts_character = (data & 0xC0) != 0x80
    inked = ~np.isin(data, [9, 10, 11, 12, 13, 32])
    characters = np.concatenate([[0], np.cumsum(starts_character & inked)])
    out = {"n_words": words.count, "word_chars": total(row_of, starts_character & inked),
           "n_symbols": total(row_of, _SYMBOL[data])}

    # Lines with a word: those in which one starts.
    breaks = np.union1d(np.flatnonzero(data == 10), offsets[1:] - 1) if len(data) else np.empty(0, np.int64)
    line = np.unique(np.searchsorted(breaks, words.start))
    begin = np.where(line > 0, breaks[line - 1] + 1, 0) if len(line) else line
    end = breaks[line] + (data[breaks[line]] != 10) if len(line) else line
    owner = np.searchsorted(offsets, begin, side="right") - 1
    lines = np.stack([owner.astype(np.uint64), text.ids(begin, end), (end - begin).astype(np.uint64)])
    distinct = np.unique(lines, axis=1)[0].astype(np.int64)
    out["n_dup_lines"] = total(owner) - total(distinct)

    ids, at = words.windows(text.ids(words.start, words.end), REPEAT_WORDS)
    again = repeated(mix(ids + mix(words.row[at].astype(np.uint64))))
    ids, at = ids[again], at[again]
    follows = np.zeros(len(at), bool)
    follows[:-1] = (at[1:] == at[:-1] + 1) & (words.row[at[1:]] == words.row[at[:-1]])
    symbols = mix(ids + mix(words.row[at].astype(np.uint64)))
    length = longest_repeats(at, symbols, follows) + REPEAT_WORDS - 1
    change = np.zeros(len(words.start) + 1, np.int64)
    np.add.at(change, at, 1)
    np.add.at(change, at + length, -1)
    covered = np.cumsum(change)[:-1] > 0
    out["n_repeat_words"] = total(words.row[covered])
    out["repeat_chars"] = total(words.row[covered], (characters[words.end] - characters[words.start])[covered])
    longest = np.zeros(rows, np.int64)
    np.maximum.at(longest, words.row[at], length)
    out["longest_repeat_words"] = longest
    return out


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n = batch.num_columns - 1
        data, offsets = buffer_of(batch.column(n))
        for a, b in slices(offsets, SLICE_BYTES):
            found = measures(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
            part = batch.slice(a, b - a)
            yield pa.RecordBatch.from_arrays(
                [*part.columns[:n], *(pa.array(found[m]) for m in MEASURES)],
                names=[*batch.schema.names[:n], *MEASURES])


def judge_quality(docs: DataFrame, text: str = "text", min_words: int = 10, max_repeat_words: float = 0.2,
                  max_repeat_chars: float = 0.25, max_longest_repeat: int = 100) -> DataFrame:
    """Every row of ``docs`` with its measures, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than ``min_words`` words, or more than the share
    ``max_repeat_words`` of them in passages of 5 words or more that occur again.
    ``kept``: not so, and such passages hold at most ``max_repeat_chars`` of the
    characters, none longer than ``max_longest_repeat`` words or a twentieth of
    the text, whichever is more.

    Null, empty and blank texts have no words and fail.  Every row is judged alone,
    repeated rows too.  Input columns named like a result column are replaced.
    """
    results = {*MEASURES, "base_failed", "kept"}
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in results]).alias("row")
    source = docs.select(others, F.col(text).alias("text"))
    schema = f"row {source.schema['row'].dataType.simpleString()}, " + ", ".join(f"{m} long" for m in MEASURES)
    measured = source.mapInArrow(_measured, schema).select("row.*", *MEASURES)
    base_failed = (F.col("n_words") < min_words) | (
        F.col("n_repeat_words") > F.lit(max_repeat_words) * F.col("n_words"))
    repetitive = (F.col("repeat_chars") > F.lit(max_repeat_chars) * F.col("word_chars")) | (
        F.col("longest_repeat_words") > F.greatest(F.lit(max_longest_repeat), F.col("n_words") / 20))
    return measured.withColumn("base_failed", base_failed).withColumn("kept", ~base_failed & ~repetitive)


def document_quality(spark, base_dir: str) -> DataFrame:
    """Measures of repetition and the verdict on every document."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    return judge_quality(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        "kept", "repeat_chars", "longest_repeat_words")
