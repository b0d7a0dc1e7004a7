"""Training text for chat models from records in different layouts.

Records arrive as JSON objects that hold a prompt and its answer, an instruction
with input and output, or a list of messages.  The set of nested field names of a
record that some layout uses, hashed, is the fingerprint of its layout; a table maps each known
fingerprint to a declaration of which fields are whose turn.  Turns are then
written in one template:

    <|im_start|>ROLE
    TEXT<|im_end|>

Control strings inside texts are escaped by a backslash after their first
character, so the template can be read back and no text can forge a turn.  Loss
spans mark the assistant's words.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"

# For each layout, its fields and how they become turns: (role, field of the text)
# for a record with one field per turn, or the list of messages with the fields
# of each one's role and text.
LAYOUTS = [
    (("prompt", "response"), [("user", "prompt"), ("assistant", "response")]),
    (("prompt", "completion"), [("user", "prompt"), ("assistant", "completion")]),
    (("question", "answer"), [("user", "question"), ("assistant", "answer")]),
    (("instruction", "output"), [("user", "instruction"), ("assistant", "output")]),
    (("instruction", "input", "output"),
     [("user", "instruction"), ("user", "input"), ("assistant", "output")]),
    (("system", "prompt", "response"),
     [("system", "system"), ("user", "prompt"), ("assistant", "response")]),
    (("messages[].role", "messages[].content"), ("messages", "role", "content")),
    (("conversations[].from", "conversations[].value"), ("conversations", "from", "value")),
]

# Other names of the three roles.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def field_paths(record: object, path: str = "") -> set[str]:
    """Names of all fields that hold a value, with those above them; [] is a list."""
    if isinstance(record, dict):
        return {p for k, v in record.items() for p in field_paths(v, f"{path}.{k}" if path else k)}
    if isinstance(record, list):
        return {p for v in record for p in field_paths(v, path + "[]")} or {path + "[]"}
    return {path}


def fingerprint(paths) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


class Layouts:
    """Declared layouts by fingerprint."""

    def __init__(self, layouts: list):
        # The second kind is a conversation without messages.
        known = [*layouts, *(((f"{turns[0]}[]",), turns) for _, turns in layouts if isinstance(turns, tuple))]
        self.turns = {fingerprint(paths): turns for paths, turns in known}
        self.fields = sorted({path for paths, _ in known for path in paths})

    def used(self, path: str) -> bool:
        """Whether a layout uses the field; a value of another shape in it makes another layout."""
        return any(path == f or not f.endswith("[]") and path.startswith((f"{f}.", f"{f}[]")) for f in self.fields)

    def of(self, record: object):
        """How ``record`` becomes turns; fields that no layout uses do not matter."""
        return self.turns.get(fingerprint(filter(self.used, field_paths(record))))


KNOWN = Layouts(LAYOUTS)


def turns_of(record: object, layouts: Layouts = KNOWN) -> list[tuple[str, str]] | None:
    """(role, text) of each turn, or None if the layout is unknown."""
    turns = layouts.of(record)
    if turns is None or not isinstance(record, dict):
        return None
    if isinstance(turns, tuple):
        each, role, text = turns
        found = [(m.get(role), m.get(text)) for m in record[each]]
    else:
        found = [(role, record[text]) for role, text in turns]
    as_text = lambda x: x if isinstance(x, str) else "" if x is None else json.dumps(x)
    return [(ROLES.get(as_text(r), as_text(r)), as_text(t)) for r, t in found]


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def formatted(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The template's text of ``turns`` and the spans of the assistant's words in it,
    in code points.  A line break in a role is written as a space."""
    parts, at, spans = [], 0, []
    for role, text in turns:
        head, body = f"{START}{escape(role.replace('\n', ' '))}\n", escape(text)
        if role == "assistant":
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


def turns_in(chat: str) -> list[tuple[str, str]]:
    """The turns of a formatted chat, read back."""
    found = [part[:-len(END)].partition("\n") for part in chat.split(START)[1:]]
    return [(unescape(role), unescape(text)) for role, _, text in found]


def _by_record(one: Callable, schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, batch.num_rows, 1024):
                rows = [one(*row) for row in zip(*(c.to_pylist() for c in batch.slice(a, 1024).columns))]
                yield pa.RecordBatch.from_pylist(rows, schema=schema)
    return run


_CHAT = pa.schema([("record_id", pa.int64()), ("chat", pa.string()), ("loss_spans", pa.list_(pa.struct(
    [("start", pa.int64()), ("end", pa.int64())])))])


def _format_record(record_id, record, layouts: Layouts = KNOWN):
    try:
        turns = turns_of(json.loads(record), layouts) if record else None
    except ValueError:
        turns = None
    if turns is None:
        return {"record_id": record_id, "chat": None, "loss_spans": None}
    chat, spans = formatted(turns)
    return {"record_id": record_id, "chat": chat, "loss_spans": [{"start": a, "end": b} for a, b in spans]}


def format_chats(records: DataFrame, record_id: str, record: str, layouts: list = LAYOUTS) -> DataFrame:
    """``record_id``, ``chat`` and ``loss_spans`` of every JSON record in one of
    ``layouts``, declared as in ``LAYOUTS``.

    Records that are null, no JSON object or of an unknown layout have a null
    ``chat``, so that their layouts can be listed.  A null text or role is empty.
    Repeated records are formatted each; other columns are not used.
    """
    known = Layouts(layouts)
    return records.select(F.col(record_id).cast("long"), F.col(record)).mapInArrow(
        _by_record(lambda key, value: _format_record(key, value, known), _CHAT),
        "record_id long, chat string, loss_spans array<struct<start long, end long>>")


def message_records(conversations: DataFrame) -> DataFrame:
    """One record in the layout of a message list per ``conv_id``, from a table with a
    row per turn.  Rows of the same turn follow each other by role and text."""
    message = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                       F.coalesce("text", F.lit("")).alias("content"))
    messages = F.transform(F.array_sort(F.collect_list(message)), lambda m: m.dropFields("turn"))
    return conversations.groupBy("conv_id").agg(
        F.to_json(F.struct(messages.alias("messages"))).alias("record"))


_DIGEST = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                     ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])


def _digest(conv_id, chat, spans):
    turns = turns_in(chat)
    learned = "".join(unescape(chat[s["start"]:s["end"]]) for s in spans)
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    return {"conv_id": conv_id, "n_turns": len(turns),
            "turns_sha256": sha("".join(f"{role}\n{text}\n" for role, text in turns)),
            "loss_chars": len(learned), "loss_sha256": sha(learned), "formatted_chars": len(chat)}


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Digests of the turns and of the learned words of every conversation, read back
    from its formatted text."""
    chats = format_chats(message_records(conversations), "conv_id", "record")
    return chats.mapInArrow(_by_record(_digest, _DIGEST), (
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
        "formatted_chars long"))
