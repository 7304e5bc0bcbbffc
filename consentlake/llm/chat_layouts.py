"""Conversations of many layouts in one training format.

A record's nested field paths are hashed to a fingerprint. Each known layout is declared
by the paths of its texts; its fingerprint selects how a record becomes turns. Fields that
no layout uses, such as ids and dates, don't count.

A formatted conversation is a text in which every turn reads ``### role: text </turn>``.
Characters that would look like these marks are escaped by backslashes inside roles and
texts, so a formatted text gives back its turns exactly. The loss mask lists where the
assistant speaks.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from consentlake.llm.vectorized import arrow_column

#: Per layout, its turns: role (or the path of one) and path of the text.
LAYOUTS = [
    [("turns[].role", "turns[].text")],
    [("messages[].role", "messages[].content")],
    [("conversations[].from", "conversations[].value")],
    [("=user", "prompt"), ("=assistant", "completion")],
    [("=user", "prompt"), ("=assistant", "response")],
    [("=user", "question"), ("=assistant", "answer")],
    [("=user", "instruction"), ("=assistant", "output")],
    [("=user", "instruction+input"), ("=assistant", "output")],
    [("=system", "system"), ("=user", "instruction+input"), ("=assistant", "output")],
    [("=system", "system"), ("=user", "prompt"), ("=assistant", "response")],
]
#: Names of roles in other layouts.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}

_MARK = re.compile(r"\\|#{3,}|</turn>")
_END = re.compile(r"\\.|( </turn>\n)", re.S)


def _paths(layout: list[tuple[str, str]]) -> set[str]:
    return {path for pair in layout for names in pair if names[0] != "=" for path in names.split("+")}


_USED = set().union(*map(_paths, LAYOUTS))


def field_paths(record: object, path: str = "") -> Iterator[str]:
    """The nested field paths of a record; ``[]`` stands for every element of a list."""
    if isinstance(record, dict):
        for name, value in record.items():
            yield from field_paths(value, f"{path}.{name}" if path else name)
    elif isinstance(record, list):
        for value in record:
            yield from field_paths(value, f"{path}[]")
    else:
        yield path


def fingerprint(paths: set[str]) -> str:
    """Hash of those field paths that layouts use."""
    return hashlib.sha256("\n".join(sorted(paths & _USED)).encode()).hexdigest()[:16]


MAPPINGS = {fingerprint(_paths(layout)): layout for layout in LAYOUTS}


def canonical_turns(record: dict) -> list[tuple[str, str]] | None:
    """A record's turns as (role, text), or None if its layout isn't known. Null is empty."""
    layout = MAPPINGS.get(fingerprint(set(field_paths(record))))
    if layout is None:
        return None
    turns = []
    for role, path in layout:
        if "[]." in path:
            entries, name = path.split("[].")
            said = role.split("[].")[1]
            names = ROLES if said == "from" else {}
            turns += [(names.get(entry.get(said) or "", entry.get(said) or ""), entry.get(name) or "") for entry in record[entries]]
        else:
            turns.append((role[1:], "\n".join(filter(None, (record[name] for name in path.split("+"))))))
    return turns


def escape(text: str) -> str:
    """Put backslashes before what a reader could take for marks."""
    return _MARK.sub(lambda mark: "".join("\\" + c for c in mark[0]) if mark[0][0] == "#" else "\\" + mark[0], text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """Formatted text, and the loss mask: start and end of each assistant text in it."""
    pieces, mask, at = [], [], 0
    for role, text in turns:
        head, text = f"### {escape(role).replace(':', chr(92) + ':')}: ", escape(text)
        if role == "assistant":
            mask.append((at + len(head), at + len(head) + len(text)))
        pieces.append(f"{head}{text} </turn>\n")
        at += len(pieces[-1])
    return "".join(pieces), mask


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted text."""
    turns, at = [], 0
    while at < len(formatted):
        colon = re.compile(r"### ((?:\\.|[^\\:])*): ", re.S).match(formatted, at)
        end = next(found for found in _END.finditer(formatted, colon.end()) if found[1])
        turns.append((unescape(colon[1]), unescape(formatted[colon.end() : end.start()])))
        at = end.end()
    return turns


def format_records(records: DataFrame) -> DataFrame:
    """Format records (conv_id, record: JSON text): conv_id, formatted, loss_mask.

    Both are null for text that isn't a JSON object and for unknown layouts, so that a
    caller can count and inspect them.
    """

    def run(texts: pa.Array) -> pa.Array:
        formatted, masks = [], []
        for text in texts:
            try:
                record = json.loads(text.as_py() or "null")
            except ValueError:
                record = None
            turns = canonical_turns(record) if isinstance(record, dict) else None
            line, mask = format_turns(turns) if turns is not None else (None, None)
            formatted.append(line)
            masks.append(None if mask is None else [{"start": a, "end": b} for a, b in mask])
        spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return pa.StructArray.from_arrays([pa.array(formatted, pa.string()), pa.array(masks, spans)], ["formatted", "loss_mask"])

    column = arrow_column(run, "struct<formatted:string,loss_mask:array<struct<start:bigint,end:bigint>>>")
    return records.select("conv_id", column("record").alias("made")).select("conv_id", "made.*")


def records_from_rows(rows: DataFrame) -> DataFrame:
    """Gather rows by turn (conv_id, turn, role, text) into a record per conversation.

    A conversation is one training example, so its rows meet in one record. Rows of the
    same turn are ordered by role and text; repeated rows all stay; null roles and texts
    are empty.
    """
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    gathered = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("turns"))
    return gathered.select("conv_id", F.to_json(F.struct("turns")).alias("record"))


def read_formatted(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back: conv_id, formatted, turns (role, text), loss_text.

    ``loss_text`` is all text under the loss mask, unescaped.
    """

    def run(texts: pa.Array, masks: pa.Array) -> pa.Array:
        turns, losses = [], []
        for text, mask in zip(texts.to_pylist(), masks.to_pylist(), strict=True):
            turns.append(None if text is None else [{"role": role, "text": said} for role, said in read_turns(text)])
            losses.append(None if text is None else "".join(unescape(text[span["start"] : span["end"]]) for span in mask))
        pairs = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        return pa.StructArray.from_arrays([pa.array(turns, pairs), pa.array(losses, pa.string())], ["turns", "loss_text"])

    column = arrow_column(run, "struct<turns:array<struct<role:string,text:string>>,loss_text:string>")
    return formatted.select("conv_id", "formatted", column("formatted", "loss_mask").alias("read")).select("conv_id", "formatted", "read.*")
