"""Documents that contain or paraphrase benchmark items, found by latent semantic retrieval.

1. The documents' passages of 32 words are the rows of a TF-IDF matrix.  Each task adds its
   passages, with random signs, into a few rows; the sum of all tasks is a small matrix
   with nearly the same right singular vectors, which the driver decomposes (a randomised SVD).
2. Words become vectors in that latent space.  A window of a document is the sum of its words'
   vectors, so windows of any length and place are cheap: each item is compared, by cosine,
   with windows of its own length that overlap by three quarters.  Long items are searched in pieces.
3. Where a window is near an item, the longest common subsequence of the words decides: it must
   cover most of the item, or a fair part of it with the item's answer, its last sentence.  So
   reordered or reworded items are found while texts on the same subject are left alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affil.llm.strings import Substrings, Words, buffer_of, mix, ranges, slices

SLICE_BYTES = 1 << 18

# Hashed vocabulary, words of a passage, rows of the sketch, dimensions of the latent space.
CELLS, PASSAGE, SKETCH, LATENT = 8192, 32, 256, 128

# Cells whose sums travel in one row.
PART = 64

# Least cosine between an item and a window that is worth comparing word by word.
NEAR = 0.35

# Window lengths and the words from one window to the next.
WINDOWS = {4: 1, 6: 1, 8: 2, 12: 2, 16: 4, 24: 4, 32: 8, 48: 8, 64: 16}

# Bytes of benchmark text that the tasks hold at once.
ITEM_BYTES = 16 << 20

# Letters are lower-cased and ASCII punctuation parts words, as blanks do.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = 32


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[Words, np.ndarray, np.ndarray]:
    """Words of a slice, their identifiers and vocabulary cells."""
    plain = _PLAIN[data]
    words = Words(plain, offsets)
    ids = Substrings(plain).ids(words.start, words.end)
    return words, ids, (ids >> np.uint64(51)).astype(np.int64)


def _once(cell: np.ndarray, row: np.ndarray) -> np.ndarray:
    """The cells without those that one of the last ``PASSAGE`` words of the text has too, so
    that a word said over and over does not outweigh the others."""
    order = np.argsort(cell.astype(np.uint16), kind="stable")
    again = (np.diff(cell[order]) == 0) & (np.diff(order) <= PASSAGE) & (np.diff(row[order]) == 0)
    cell = cell.copy()
    cell[order[1:][again]] = CELLS
    return cell


def _blocks(words: Words, cell: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First word, text, number in the text and cells of each block of ``size`` words; the
    last of a text may be short, which the cell after the vocabulary fills up."""
    first = np.cumsum(words.count) - words.count
    many = -(-words.count // size)
    row = np.repeat(np.arange(words.rows), many)
    number = ranges(np.zeros(words.rows, np.int64), many)
    start = number * size + first[row]
    place = start[:, None] + np.arange(size)
    inside = place < (first + words.count)[row][:, None]
    return start, row, number, np.where(inside, cell.take(place, mode="clip"), CELLS)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task's passages, added with random signs into ``SKETCH`` rows, and a last row with
    the number of passages that have each cell.  Signs and rows depend on the document's
    id and the passage's place, so the sum is the same however the texts are dealt to tasks."""
    total = np.zeros((SKETCH + 1) * (CELLS + 1), np.int64)
    for batch in batches:
        doc = batch.column(0).fill_null(0).to_numpy(zero_copy_only=False).astype(np.uint64)
        data, offsets = buffer_of(batch.column(1))
        for a, b in slices(offsets, SLICE_BYTES):
            words, _, cell = _words(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
            if not len(cell):
                continue
            _, row, number, cells = _blocks(words, cell, PASSAGE)
            cells = np.sort(cells.astype(np.uint16), axis=1).astype(np.int64)
            cells[:, 1:][cells[:, 1:] == cells[:, :-1]] = CELLS
            chance = mix(mix(doc[a:b])[row] + number.astype(np.uint64))
            into = (chance % np.uint64(SKETCH)).astype(np.int64)[:, None] * (CELLS + 1) + cells
            sign = 1 - 2 * (chance >> np.uint64(63)).astype(np.int64)
            np.add.at(total, into.ravel(), np.repeat(sign, PASSAGE))
            total[-CELLS - 1:] += np.bincount(cells.ravel(), minlength=CELLS + 1)
    if total.any():
        yield _parts({k: part for k, part in enumerate(np.split(
            total.reshape(SKETCH + 1, -1)[:, :CELLS], CELLS // PART, axis=1))})


def _parts(sums: dict[int, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"part": pa.array(list(sums), pa.int32()),
                                       "sums": [part.astype("<i8").tobytes() for part in sums.values()]})


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for k, part in zip(batch.column(0).to_pylist(), batch.column(1)):
            sums[k] = sums.get(k, 0) + np.frombuffer(part.as_buffer(), "<i8")
    if sums:
        yield _parts(sums)


def latent_words(source: DataFrame) -> np.ndarray:
    """Vector of each vocabulary cell in the latent space of all texts of ``source`` (id,
    text), whose singular directions have equal weight; the cell after the vocabulary is null."""
    schema = "part int, sums binary"
    parts = (source.mapInArrow(_sketch, schema).repartition("part")
             .mapInArrow(_added, schema).collect())
    vectors = np.zeros((CELLS + 1, LATENT), np.float32)
    if parts:
        sums = np.hstack([np.frombuffer(r["sums"], "<i8").reshape(SKETCH + 1, PART)
                          for r in sorted(parts, key=lambda r: r["part"])]).astype(float)
        # Squared, as rare words tell more than the subject about where a text is from.
        weight = np.log1p(sums[-1].max() / (1 + sums[-1])) ** 2
        rows = sums[:-1] * weight
        values, left = np.linalg.eigh(rows @ rows.T)
        top = np.flatnonzero(values > 1e-9 * values[-1])[-LATENT:]
        vectors[:-1, :len(top)] = weight[:, None] * (rows.T @ left[:, top]) / values[top]
        vectors /= np.abs(vectors).max() or 1
    return vectors


@dataclass(frozen=True)
class Items:
    """Benchmark items as words, and their pieces by the length of the windows to search."""
    ids: list
    words: list[list[int]]
    sizes: np.ndarray
    keys: np.ndarray        # of each word of each item of 64 words at most, ascending
    bits: np.ndarray        # the places where the item has that word
    answer: list[int]       # words of the item before its last sentence
    pieces: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]    # item, first word, unit vector
    vectors: np.ndarray


def _items(ids: list, texts: list[str], vectors: np.ndarray) -> Items:
    words, answer, pieces = [], [], {}
    count = lambda text: _words(*buffer_of(pa.array([text])))
    for i, text in enumerate(texts):
        _, found, cell = count(text)
        words.append(found.tolist())
        body = text.rstrip(" \n.!?")
        last = max(body.rfind(mark) for mark in (". ", "! ", "? ", "\n")) + 1
        before = len(count(text[:last])[1]) if last else 0
        answer.append(before if before < len(found) else 0)
        bounds = np.linspace(0, len(found), -(-len(found) // max(WINDOWS)) + 1).astype(int).tolist()
        for a, b in zip(bounds, bounds[1:]):
            vector = vectors[_once(cell[a:b], np.zeros(b - a))].sum(axis=0)
            length = min(WINDOWS, key=lambda n: abs(np.log(n / (b - a))))
            pieces.setdefault(length, []).append((i, a, vector / (np.linalg.norm(vector) or 1)))
    short = [(i, found) for i, found in enumerate(words) if len(found) <= 64]
    keys, which = np.unique(np.concatenate([np.empty(0, np.uint64), *(
        np.array(found, np.uint64) ^ mix(np.array([i], np.uint64)) for i, found in short)]), return_inverse=True)
    bits = np.zeros(max(len(keys), 1), np.uint64)
    np.bitwise_or.at(bits, which, np.uint64(1) << ranges(
        np.zeros(len(short), np.int64), np.array([len(found) for _, found in short])).astype(np.uint64))
    return Items(
        ids, words, np.array(list(map(len, words))), np.append(keys, ~np.uint64(0)), np.append(bits, np.uint64(0)),
        answer, {n: tuple(map(np.array, zip(*found))) for n, found in pieces.items()}, vectors)


def stretch(n: np.ndarray) -> np.ndarray:
    """Words of a document among which an item of ``n`` words is looked for."""
    return 2 * n + np.minimum(n, 24)


def common_words(item: list[int], text: list[int], least: float = 0) -> list[int]:
    """Places in ``item`` of a longest common subsequence with ``text``; none if it
    has fewer than ``least`` words."""
    places: dict[int, int] = {}
    for i, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << i
    # Bit i is clear where the first i + 1 words have one more word in common.
    full = (1 << len(item)) - 1
    row, rows = full, []
    text = [word for word in text if word in places]
    for word in text:
        match = row & places[word]
        row = ((row + match) | (row - match)) & full
        rows.append(row)
    if len(item) - row.bit_count() < least:
        return []
    found, i, j = [], len(item) - 1, len(text) - 1
    while i >= 0 and j >= 0:
        if rows[j] >> i & 1:
            i -= 1
        elif j and not rows[j - 1] >> i & 1:
            j -= 1
        else:
            found.append(i)
            i, j = i - 1, j - 1
    return found[::-1]


def _near(words: Words, cell: np.ndarray, known: Items) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Items with a window near them, its text, and the word where the item would start."""
    size = min(WINDOWS[n] for n in known.pieces)
    start, row, number, cells = _blocks(words, _once(cell, words.row), size)
    one = known.vectors.take(cells[:, 0], axis=0)
    for k in range(1, size):
        one += known.vectors.take(cells[:, k], axis=0)
    # Sums of two and of four blocks; those at the end of the slice hold fewer.
    two = one.copy()
    two[:-1] += one[1:]
    four = two.copy()
    four[:-2] += two[2:]
    found = []
    for length, (item, first, vector) in known.pieces.items():
        at = np.flatnonzero(number % (WINDOWS[length] // size) == 0)
        window, blocks = four.take(at, axis=0), length // size
        for k in range(4, blocks, 4):
            window += (four if k + 4 <= blocks else two).take(at + k, axis=0, mode="clip")
        least = NEAR * np.sqrt(np.einsum("ij,ij->i", window, window))
        piece, place = np.divmod(np.flatnonzero(vector @ window.T > least), len(at))
        found.append((item[piece], row[at[place]], start[at[place]] - first[piece]))
    return tuple(map(np.concatenate, zip(*found)))


def _common_counts(known: Items, item: np.ndarray, ids: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Words that each ``item``, of 64 words at most, has in common, in order, with ``ids`` from
    its ``low`` to its ``high``: what ``common_words`` does, for all stretches at once."""
    row = np.full(len(low), ~np.uint64(0))
    own = mix(item.astype(np.uint64))
    for k in range(int((high - low).max(initial=0))):
        key = ids.take(low + k, mode="clip") ^ own
        at = np.searchsorted(known.keys, key)
        match = np.where((known.keys.take(at, mode="clip") == key) & (low + k < high),
                         known.bits.take(at, mode="clip"), np.uint64(0)) & row
        row = (row + match) | (row ^ match)
    return np.bitwise_count(~row)


def _together(answer: list[int], text: list[int], share: float) -> bool:
    """Whether ``share`` of the answer stands in order among twice as many words: common
    words strewn over a longer text come in any order by chance."""
    step = -(-len(answer) // 4)
    return any(common_words(answer, text[k:k + 2 * len(answer) + step - 1], share * len(answer))
               for k in range(0, len(text), step))


def _matches(items, close: float, loose: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = items.value
        least = min(close, loose)
        for batch in batches:
            data, offsets = buffer_of(batch.column(1))
            doc = batch.column(0).to_pylist()
            for a, b in slices(offsets, SLICE_BYTES):
                words, ids, cell = _words(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                if not len(cell) or not known.ids:
                    continue
                best: dict[tuple[int, int], tuple[float, int]] = {}
                first = np.cumsum(words.count) - words.count
                item, row, start = _near(words, cell, known)
                span = stretch(known.sizes[item])
                low = np.maximum(first[row], start - (span - known.sizes[item]) // 2)
                high = np.minimum((first + words.count)[row], low + span)
                short = np.flatnonzero(known.sizes[item] <= 64)
                enough = np.ones(len(item), bool)
                enough[short] = _common_counts(known, item[short], ids, low[short], high[short]) >= (
                    least * known.sizes[item[short]])
                item, row, low, high = item[enough], row[enough], low[enough], high[enough]
                for i, r, p, q in zip(item.tolist(), row.tolist(), low.tolist(), high.tolist()):
                    item, answer, n = known.words[i], known.answer[i], len(known.words[i])
                    text = ids[p:q].tolist()
                    share = len(common_words(item, text, least * n)) / n
                    if share > best.get((r, i), (0.0, 0))[0] and (
                            share >= close or share >= loose and _together(item[answer:], text, close)):
                        best[r, i] = share, p - int(first[r])
                if best:
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": pa.array([doc[a + r] for r, _ in best], pa.int64()),
                        "item_id": pa.array([known.ids[i] for _, i in best], pa.int64()),
                        "share": [s for s, _ in best.values()], "near_word": [w for _, w in best.values()]})
    return run


def _blocks_of_items(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The benchmark's items that have words, in blocks of about ``ITEM_BYTES`` of text."""
    block, size = [], 0
    for item, text in benchmark.toLocalIterator():
        if text and len(_words(*buffer_of(pa.array([text])))[1]):
            block.append((item, text))
            size += len(text)
            if size >= ITEM_BYTES:
                yield block
                block, size = [], 0
    if block:
        yield block


def contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", doc_id: str = "doc_id",
                 item_id: str = "item_id", close: float = 0.75, loose: float = 0.5) -> DataFrame:
    """``doc_id``, ``item_id``, ``share`` (of the item's words found in order) and
    ``near_word`` (where to look) of every document that holds a benchmark item.

    An item counts with ``close`` of its words, or with ``loose`` of them and ``close``
    of its last sentence, which then must stand together.  All documents shape the latent
    space and all are searched, once for each block of the benchmark that a task can hold.
    Items without words match nothing, as do null and empty texts.  Repeated rows are
    reported each; other columns are not used.  A text is searched as one piece, which
    takes about a hundred bytes of a task's memory for each byte of a very long one.
    """
    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    schema = "doc_id long, item_id long, share double, near_word long"
    # Made without Python, whose rows would keep workers of their own on every executor.
    found, vectors = docs.sparkSession.sql(
        "SELECT 0L AS doc_id, 0L AS item_id, 0D AS share, 0L AS near_word WHERE false"), None
    for block in _blocks_of_items(benchmark.select(F.col(item_id).cast("long"), F.col(text)).distinct()):
        vectors = latent_words(source) if vectors is None else vectors
        items = docs.sparkSession.sparkContext.broadcast(_items(*map(list, zip(*block)), vectors))
        found = found.unionAll(source.mapInArrow(_matches(items, close, loose), schema))
    return found


def contaminated_documents(spark, base_dir: str) -> DataFrame:
    """Documents that hold items of the benchmark, with the items."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return contaminated(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet"))
