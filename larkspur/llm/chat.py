"""Chat formatting of records in any known layout.

Chat data comes as prompt and response, as instruction, input and output, or
as lists of messages with differing field names.  The nested field paths of a
record are hashed into a fingerprint, which selects a declarative mapping to
canonical turns, ``role`` and ``text``.  Turns are rendered as

    <turn ROLE>
    TEXT</turn>

with a backslash before every backslash and control string inside a text, so
that the output can be parsed back exactly.  The loss mask holds the places
of the assistant's texts.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = "array<struct<role:string,text:string>>"
SPANS = "array<struct<start:int,end:int>>"


class Layout(NamedTuple):
    """How records with the field ``paths`` become turns.

    Either each element of the list ``turns`` is a turn with its ``role`` and
    ``text`` fields, or each of ``fields`` is a turn: the role, and the names
    of the fields whose texts make it up, empty ones left out.
    """

    name: str
    paths: tuple[str, ...]
    turns: str = ""
    role: str = ""
    text: str = ""
    fields: tuple[tuple[str, tuple[str, ...]], ...] = ()


ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}
LAYOUTS = [
    Layout("messages", ("messages", "messages[].content", "messages[].role"), "messages", "role", "content"),
    Layout("conversations", ("conversations", "conversations[].from", "conversations[].value"), "conversations", "from", "value"),
    Layout("prompt", ("prompt", "response"), fields=(("user", ("prompt",)), ("assistant", ("response",)))),
    Layout("completion", ("completion", "prompt"), fields=(("user", ("prompt",)), ("assistant", ("completion",)))),
    Layout("instruction", ("input", "instruction", "output"),
           fields=(("user", ("instruction", "input")), ("assistant", ("output",)))),
    Layout("system prompt", ("prompt", "response", "system"),
           fields=(("system", ("system",)), ("user", ("prompt",)), ("assistant", ("response",)))),
]


def field_paths(value: Any, prefix: str = "") -> set[str]:
    """The paths of all fields, such as ``messages[].role``; list elements share theirs."""
    if isinstance(value, dict):
        own = {f"{prefix}{name}" for name in value}
        return own.union(*[field_paths(v, f"{prefix}{name}" + "." * isinstance(v, dict)) for name, v in value.items()])
    if isinstance(value, list):
        return set().union(*[field_paths(v, f"{prefix}[].") for v in value if isinstance(v, dict)])
    return set()


def fingerprint(paths: set[str] | tuple[str, ...]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


def canonical(record: Any, layout: Layout) -> list[tuple[str, str]]:
    text = lambda v: v if isinstance(v, str) else "" if v is None else json.dumps(v, ensure_ascii=False)
    if layout.turns:
        turns = [(text(t[layout.role]), text(t[layout.text])) for t in record[layout.turns]]
        return [(ROLES.get(role, role), said) for role, said in turns]
    return [(role, "\n\n".join(filter(None, (text(record[n]) for n in names)))) for role, names in layout.fields]


def to_turns(records: DataFrame, layouts: list[Layout] = LAYOUTS, record: str = "record") -> DataFrame:
    """``records`` with the ``fingerprint``, ``layout`` and ``turns`` of the JSON column ``record``.

    A record of an unknown layout keeps its fingerprint and has null
    ``layout`` and ``turns``; so has one that is null or no JSON object,
    without a fingerprint.  Null roles and texts are empty.  Columns with the
    names of the results are replaced.
    """
    known = {fingerprint(layout.paths): layout for layout in layouts}
    # An empty list has no elements whose fields could be seen.
    known |= {fingerprint((layout.turns,)): layout for layout in layouts if layout.turns}

    def convert(source: str | None) -> tuple[str | None, str | None, list[dict] | None]:
        try:
            parsed = json.loads(source or "null")
        except ValueError:
            parsed = None
        if not isinstance(parsed, dict):
            return None, None, None
        mark = fingerprint(field_paths(parsed))
        if not (layout := known.get(mark)):
            return mark, None, None
        return mark, layout.name, [{"role": r, "text": t} for r, t in canonical(parsed, layout)]

    return _with_columns(records, record, convert, {"fingerprint": "string", "layout": "string", "turns": TURNS})


_CONTROL = re.compile(r"\\|<(?=/?turn)")
_TURN = re.compile(r"<turn ((?:[^\\>]+|\\.)*+)>\n((?:[^\\<]+|\\.|<(?!/?turn))*+)</turn>\n", re.DOTALL)


def escape(text: str) -> str:
    return _CONTROL.sub(lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def render(turns: list[dict] | None) -> tuple[str, list[dict]]:
    """The formatted chat and the places of the assistant's texts in it."""
    parts, spans, length = [], [], 0
    for turn in turns or []:
        role, text = turn["role"] or "", escape(turn["text"] or "")
        head = f"<turn {escape(role).replace('>', chr(92) + '>')}>\n"
        if role == "assistant":
            spans.append({"start": length + len(head), "end": length + len(head) + len(text)})
        parts.append(f"{head}{text}</turn>\n")
        length += len(parts[-1])
    return "".join(parts), spans


def format_chats(chats: DataFrame) -> DataFrame:
    """``chats`` with ``formatted`` and ``loss_mask`` from ``turns``; no turns give an empty text."""
    return _with_columns(chats, "turns", render, {"formatted": "string", "loss_mask": SPANS})


def parse_chats(formatted: DataFrame) -> DataFrame:
    """``formatted`` with ``turns`` parsed back from the formatted text."""
    def parse(text: str | None) -> tuple[list[dict]]:
        return ([{"role": unescape(role), "text": unescape(said)} for role, said in _TURN.findall(text or "")],)

    return _with_columns(formatted, "formatted", parse, {"turns": TURNS})


def masked_texts(formatted: Column, loss_mask: Column) -> Column:
    """The unescaped texts under the loss mask, in order."""
    return F.transform(loss_mask, lambda s: F.regexp_replace(
        F.substring(formatted, s["start"] + 1, s["end"] - s["start"]), r"(?s)\\(.)", "$1"))


def _with_columns(df: DataFrame, source: str, function, results: dict[str, str]) -> DataFrame:
    """``df`` with the ``results`` that ``function`` returns for each value of ``source``."""
    kept = [f for f in df.schema.fields if f.name not in results or f.name == source]
    at = [f.name for f in kept].index(source)
    kept_out = [k for k, f in enumerate(kept) if f.name not in results]
    types = [pa.string() if t == "string" else pa.list_(pa.struct(
        [(n, pa.string() if t == TURNS else pa.int32()) for n in (("role", "text") if t == TURNS else ("start", "end"))]))
        for t in results.values()]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [function(v) for v in batch.column(at).to_pylist()]
            made = [pa.array([r[k] for r in rows], t) for k, t in enumerate(types)]
            yield pa.RecordBatch.from_arrays([*[batch.column(k) for k in kept_out], *made],
                                             names=[*[kept[k].name for k in kept_out], *results])

    names = ", ".join([f"`{kept[k].name}` {kept[k].dataType.simpleString()}" for k in kept_out] + [f"`{n}` {t}" for n, t in results.items()])
    return df.select(*[df[f.name] for f in kept]).mapInArrow(apply, names)
