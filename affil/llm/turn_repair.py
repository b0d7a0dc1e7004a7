"""Least-cost repair of conversations whose turns were lost, repeated, cut or mislabelled.

A repaired conversation has an optional system turn, then user and assistant in turn.  Edits
keep a row, change its role, delete it or insert an empty turn; the cheapest series of edits is
a shortest path through the states "nothing yet", "after system", "after user" and "after
assistant", found by backward costs: the least cost of the rest of the rows from each state.

Rows are sorted over all tasks in ranges, so a conversation of any length is cut into pieces that are
worked on side by side.  Pieces start from a guessed cost vector for their end.  The vectors that
come out are handed to the pieces before, and this is repeated until no piece gets a
vector that differs from the one it used by more than a constant, which leaves the choice of edits as it is.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from affil.llm.tables import batches_of, rows_of, stored

CHANGE_ROLE, DELETE, INSERT, KEEP_TRUNCATED = 1, 2, 5, 5
BLANKS = " \t\n\x0b\f\r"
PIECE_CHARS = 1 << 20

# States, and the cost of ending in each: a user turn lacks its answer, a system turn both.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
END = (0, 2 * INSERT, INSERT, 0)
_REACHED = {"s": {NOTHING: SYSTEM}, "u": {NOTHING: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}


def _next_turn(state: int) -> int:
    return ASSISTANT if state == USER else USER


@lru_cache(maxsize=None)
def moves(state: int, row: str) -> tuple:
    """(edits, cost, state after) of every way past a row.

    A row is b (blank) or d (duplicate), which must go, or its role's initial, x for
    other roles, as a capital if its text is truncated.
    """
    found, inserted = [], 0
    while inserted < 3:
        edits, cost = "I" * inserted, INSERT * inserted
        found.append((edits + "D", cost + DELETE, state))
        if row not in "bd":
            cost += KEEP_TRUNCATED if row.isupper() else 0
            if state in _REACHED.get(row.lower(), ()):
                found.append((edits + "K", cost, _REACHED[row.lower()][state]))
            found.append((edits + "R", cost + CHANGE_ROLE, _next_turn(state)))
        state, inserted = _next_turn(state), inserted + 1
    return tuple(found)


@lru_cache(maxsize=1 << 16)
def costs_before(row: str, after: tuple) -> tuple:
    """Backward costs before a row from those after it, less their minimum."""
    costs = [min(cost + after[reached] for _, cost, reached in moves(state, row)) for state in range(4)]
    return tuple(c - min(costs) for c in costs)


@lru_cache(maxsize=1 << 16)
def best_move(state: int, row: str, after: tuple) -> tuple:
    """The cheapest way past a row; of equal ones that with the least letters.  No way's
    letters begin with another's, so the whole audit is the least as well."""
    return min(moves(state, row), key=lambda m: (m[1] + after[m[2]], m[0]))


class _Repair:
    """The report on one conversation, built from its pieces in order."""

    def __init__(self):
        self.state, self.cost, self.audit, self.digest, self.written = NOTHING, 0, [], hashlib.sha256(), False
        self.faults, self.illegal, self.role = Counter(), 0, None
        self.first = self.last = None
        self.turns = 0

    def _write(self, role: str, text: str) -> None:
        self.digest.update(f"{'\n' if self.written else ''}{role}:{text}".encode("utf-8", "surrogatepass"))
        self.written = True

    def _insert(self, count: int) -> None:
        for _ in range(count):
            self.state = _next_turn(self.state)
            self._write("assistant" if self.state == ASSISTANT else "user", "")

    def add(self, piece: tuple, after: tuple) -> None:
        rows, roles, texts, first, last, turns = piece
        costs = [after]
        for row in reversed(rows):
            costs.append(costs_before(row, costs[-1]))
        costs.pop()
        for row, role, text in zip(rows, roles, texts):
            edits, cost, reached = best_move(self.state, row, costs.pop())
            self.audit.append(edits)
            self.cost += cost
            self._insert(len(edits) - 1)
            if edits[-1] == "R":
                role = "user" if reached == USER else "assistant"
            if edits[-1] != "D":
                self._write(role, text)
            self.state = reached
        for role in roles:
            self.illegal += self.role is not None and self.role + role[:1] not in ("su", "ua", "au")
            self.role = role[:1]
        self.faults.update("t" if row.isupper() else row for row in rows)
        self.first = first if self.first is None else self.first
        self.last = self.last if last is None else last
        self.turns += turns

    def report(self) -> tuple:
        missing = END[self.state] // INSERT
        self._insert(missing)
        return (0 if self.first is None else self.last - self.first + 1 - self.turns, self.faults["b"], self.faults["d"],
                self.faults["t"], self.illegal, self.cost + missing * INSERT, "".join(self.audit) + "I" * missing,
                self.digest.hexdigest())


def _pieces_of(rows: Iterator[tuple], most: int = 4096) -> Iterator[tuple]:
    """One conversation's rows in pieces of at most ``most`` rows: kinds, roles and texts of the rows, first
    and last turn and how many turns begin there.  Repeats are found within a piece."""
    kinds, roles, texts, seen = [], [], [], set()
    first = last = before = None
    turns = chars = 0
    for _, turn, role, text in rows:
        if len(kinds) == most or chars > PIECE_CHARS:
            yield "".join(kinds), roles, texts, first, last, turns
            kinds, roles, texts, seen, first, last, turns, chars = [], [], [], set(), None, None, 0, 0
        inked = text.rstrip(BLANKS)
        kind = role[:1] if role[:1] in ("s", "u", "a") else "x"
        if not inked:
            kind = "b"
        elif (role, text) in seen:
            kind = "d"
        elif inked[-1] not in ".!?":
            kind = kind.upper()
        seen.add((role, text))
        kinds.append(kind)
        roles.append(role)
        texts.append(text)
        chars += len(text)
        if turn is not None:
            first, last, turns, before = turn if first is None else first, turn, turns + (turn != before), turn
    yield "".join(kinds), roles, texts, first, last, turns


_REPORT = [("conv_id", pa.int64()), ("gaps", pa.int64()), ("blank", pa.int64()), ("duplicate", pa.int64()),
           ("truncated", pa.int64()), ("illegal", pa.int64()), ("cost", pa.int64()), ("audit", pa.string()),
           ("repaired_sha256", pa.string())]
_REPORT_DDL = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
               "repaired_sha256 string")
_PIECE = [("part", pa.int64()), ("kinds", pa.string()), ("roles", pa.list_(pa.string())), ("texts", pa.list_(pa.string())),
          ("first_turn", pa.int64()), ("last_turn", pa.int64()), ("turns", pa.int64()), ("digests", pa.list_(pa.binary()))]
_PIECE_DDL = ("part long, kinds string, roles array<string>, texts array<string>, first_turn long, last_turn long, "
              "turns long, digests array<binary>")


def _work_through(batches: Iterator[pa.RecordBatch], piece_rows: int) -> Iterator[pa.RecordBatch]:
    """Reports on the conversations that surely lie in this task whole and in one piece; the pieces of the others."""
    task = TaskContext.get().partitionId()

    def whole(conv_id, piece):
        repair = _Repair()
        repair.add(piece, END)
        return conv_id, *repair.report(), *[None] * len(_PIECE)

    def found():
        waiting, number = None, 0

        def part(conv_id, piece):
            digests = [hashlib.sha256(f"{len(r)} {r}{t}".encode("utf-8", "surrogatepass")).digest()[:16]
                       for r, t in zip(piece[1], piece[2])]
            return conv_id, *[None] * (len(_REPORT) - 1), (task << 32) + number, *piece, digests

        for conv_id, rows in groupby(rows_of(batches), key=itemgetter(0)):
            if waiting:
                yield whole(*waiting)
            waiting, alone = None, number > 0
            for piece in _pieces_of(rows, piece_rows):
                if waiting:
                    yield part(*waiting)
                    alone = False
                waiting, number = (conv_id, piece), number + 1
            if not alone:
                yield part(*waiting)
                waiting = None
        if waiting:
            yield part(*waiting)
    return batches_of(found(), pa.schema(_REPORT + _PIECE), 64)


def _with_repeats(pieces: DataFrame) -> DataFrame:
    """``conv_id``, ``part`` and ``kinds`` of all pieces, with the rows marked that repeat one of an earlier piece."""
    rows = pieces.select("conv_id", "part", F.posexplode("digests").alias("at", "digest"))
    first = F.min("part").over(Window.partitionBy("conv_id", "digest"))
    later = (rows.withColumn("first", first).where("part > first").groupBy("conv_id", "part")
             .agg(F.collect_set("at").alias("repeats")))
    marked = F.expr("""array_join(transform(split(kinds, ''), (kind, at) ->
        CASE WHEN kind != 'b' AND array_contains(repeats, at) THEN 'd' ELSE kind END), '')""")
    return (pieces.select("conv_id", "part", "kinds").join(later, ["conv_id", "part"], "left")
            .select("conv_id", "part", F.when(F.col("repeats").isNull(), F.col("kinds")).otherwise(marked).alias("kinds")))


def _end_costs(pieces: DataFrame) -> DataFrame:
    """``pieces`` with ``after``, the costs at the end of each, right up to a constant."""
    def run(batches):
        def rows():
            for conv_id, part, kinds, after in rows_of(batches):
                before = tuple(after)
                for row in reversed(kinds):
                    before = costs_before(row, before)
                # Rows that all go leave every vector as it is, so the piece after them counts.
                yield conv_id, part, kinds, after, None if re.fullmatch("[bd]*", kinds) else before
        vector = pa.list_(pa.int64())
        return batches_of(rows(), pa.schema([("conv_id", pa.int64()), ("part", pa.int64()), ("kinds", pa.string()),
                                             ("after", vector), ("before", vector)]))

    end = F.array(*[F.lit(c).cast("long") for c in END])
    following = F.coalesce(F.expr("lead(before) IGNORE NULLS OVER (PARTITION BY conv_id ORDER BY part)"), end)
    guess = pieces.withColumn("after", end)
    while True:
        ran = guess.mapInArrow(run, "conv_id long, part long, kinds string, after array<long>, before array<long>")
        ran = stored(ran.withColumn("right", following), "piece-costs")
        if ran.where("after != right").isEmpty():
            return ran.drop("before", "right")
        guess = ran.select("conv_id", "part", "kinds", F.col("right").alias("after"))


def _join_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reports on conversations from their pieces in order."""
    def reports():
        for conv_id, pieces in groupby(rows_of(batches), key=itemgetter(0)):
            repair = _Repair()
            for _, _, *piece, after in pieces:
                repair.add(piece, tuple(after))
            yield conv_id, *repair.report()
    return batches_of(reports(), pa.schema(_REPORT))


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None, piece_rows: int = 4096) -> DataFrame:
    """One report per ``conv_id`` of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``gaps`` counts the numbers that lack between the first and last turn, ``blank``, ``duplicate`` and
    ``truncated`` the rows by their first fault, ``illegal`` the neighbours whose roles cannot follow each
    other.  ``audit`` has a letter for each edit of the cheapest repair (Keep, Rerole, Delete, Insert), the least
    of equal ones, ``cost`` its cost, and ``repaired_sha256`` the digest of the repaired turns.

    Rows go by turn, null first, then role and text; a null role or text is empty.  Rows without
    ``conv_id`` are left out.  Ids that only ``conversations`` has get a report on no rows.
    The text of one row, and the audit of one conversation, are single values in a worker's memory.
    """
    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
    ordered = rows.repartitionByRange("conv_id", "turn").sortWithinPartitions("conv_id", "turn", "role", "text")
    found = stored(ordered.mapInArrow(partial(_work_through, piece_rows=piece_rows), f"{_REPORT_DDL}, {_PIECE_DDL}"), "repaired-conversations")
    columns = [name for name, _ in _REPORT]
    pieces = found.where("part IS NOT NULL").select("conv_id", *[name for name, _ in _PIECE])
    costs = _end_costs(_with_repeats(pieces))
    in_order = (pieces.drop("kinds", "digests").join(costs, ["conv_id", "part"])
                .select("conv_id", "part", "kinds", "roles", "texts", "first_turn", "last_turn", "turns", "after")
                .repartition("conv_id").sortWithinPartitions("conv_id", "part"))
    reports = found.where("part IS NULL").select(columns).unionByName(in_order.mapInArrow(_join_up, _REPORT_DDL))
    if conversations is None:
        return reports
    ids = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long")).distinct()
    nothing = dict(zip(columns[1:], _Repair().report()))
    return ids.join(reports, "conv_id", "left").fillna(nothing).select(columns)
