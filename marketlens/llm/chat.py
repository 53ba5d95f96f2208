"""Formatting conversations for training, checked by reading the result back.

A user's turn is ``<s>[INST] text [/INST]``, an assistant's `` text</s>`` and any other role's
``[ROLE name]text[/ROLE]``. Every turn is parsed again after it is rendered; a text that does
not come back as it was, because it holds control strings, is escaped until it does.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import slices

# A control string, with backslashes behind its first character once it is escaped.
_CONTROL = re.compile(r"([\[<])(\\*)(/?INST\]|/?s>|ROLE |/ROLE\])")
_ESCAPED = re.compile(r"([\[<])\\(\\*)(/?INST\]|/?s>|ROLE |/ROLE\])")
_TURN = re.compile(r"<s>\[INST\] (?P<user>.*?) \[/INST\]| (?P<assistant>.*?)</s>"
                   r"|\[ROLE (?P<role>[^\]]*)\](?P<other>.*?)\[/ROLE\]", re.DOTALL)


def escape(text: str) -> str:
    return _CONTROL.sub(r"\1\\\2\3", text)


def render(role: str, text: str) -> tuple[str, int, int]:
    """A turn in the template, and where its text begins and ends there."""
    before, after = {"user": ("<s>[INST] ", " [/INST]"), "assistant": (" ", "</s>")}.get(
        role, (f"[ROLE {quote(role, safe='')}]", "[/ROLE]"))
    return before + text + after, len(before), len(before) + len(text)


def parse(formatted: str) -> list[tuple[str, str]]:
    """Role and text of all turns; raises ``ValueError`` on anything else than turns."""
    turns, at = [], 0
    while at < len(formatted):
        found = _TURN.match(formatted, at)
        if not found:
            raise ValueError(f"no turn at {at}")
        role = {"user": "user", "assistant": "assistant"}.get(found.lastgroup)
        text = found[role] if role else found["other"]
        turns.append((role or unquote(found["role"]), _ESCAPED.sub(r"\1\2\3", text)))
        at = found.end()
    return turns


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """A turn that parses back to exactly this role and text."""
    body = text
    for _ in range(2):
        formatted = render(role, body)
        try:
            if parse(formatted[0]) == [(role, text)]:
                return formatted
        except ValueError:
            pass  # an unescaped end mark cut the turn short
        body = escape(body)
    raise ValueError(f"turn cannot be written reversibly: {text[:80]!r}")


def format_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn",
                         role: str = "role", text: str = "text") -> DataFrame:
    """One formatted row per turn; a conversation's rows joined in order are its training text.

    Returns ``conv_id``, ``turn``, ``formatted``, and ``loss_start`` and ``loss_end``: the code
    points of an assistant's text there, which the loss covers, both 0 for other roles. Null
    texts and roles are written as empty ones; repeated rows are turns of their own.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows = [(format_turn(r or "", t or ""), r == "assistant") for r, t in zip(
                batch.column("role").to_pylist(), batch.column("text").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), batch.column("turn"),
                 pa.array([f[0] for f, _ in rows], pa.string()),
                 pa.array([f[1] if loss else 0 for f, loss in rows], pa.int64()),
                 pa.array([f[2] if loss else 0 for f, loss in rows], pa.int64())],
                names=["conv_id", "turn", "formatted", "loss_start", "loss_end"])

    kinds = [turns.schema[c].dataType.simpleString() for c in (conversation, turn)]
    return turns.select(turns[conversation].alias("conv_id"), turns[turn].alias("turn"),
                        turns[role].alias("role"), turns[text].alias("text")).mapInArrow(
        write, f"conv_id {kinds[0]}, turn {kinds[1]}, formatted string, loss_start long, "
               "loss_end long")


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of what each formatted conversation says, parsed from the training text.

    Turns are read in order one by one, so a conversation of any length takes little memory.
    Rows with equal ``turn`` are ordered by their formatted text.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256",
                 "formatted_chars"]

        def row() -> pa.RecordBatch:
            n, said, loss, learned, chars = state
            return pa.RecordBatch.from_arrays(
                [current, *(pa.array([v]) for v in (n, said.hexdigest(), loss,
                                                    learned.hexdigest(), chars))], names=names)

        for batch in slices(batches, "formatted"):
            keys = batch.column("conv_id").to_pylist()
            done = []
            for i, (key, text, start, end) in enumerate(zip(keys, *(
                    batch.column(c).to_pylist() for c in ("formatted", "loss_start", "loss_end")),
                    strict=True)):
                if state is None or key != current[0].as_py():
                    if state is not None:
                        done.append(row())
                    current = batch.column("conv_id").slice(i, 1)
                    state = [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, said in parse(text):
                    state[0] += 1
                    state[1].update(f"{role}\n{said}\n".encode("utf-8", "replace"))
                learned = _ESCAPED.sub(r"\1\2\3", text[start:end])
                state[2] += len(learned)
                state[3].update(learned.encode("utf-8", "replace"))
                state[4] += len(text)
            if done:
                yield pa.Table.from_batches(done).combine_chunks().to_batches()[0]
        if state is not None:
            yield row()

    kind = formatted.schema["conv_id"].dataType.simpleString()
    return (formatted.repartition(F.col("conv_id"))
            .sortWithinPartitions("conv_id", "turn", "formatted").mapInArrow(
        digest, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, "
                "loss_sha256 string, formatted_chars long"))
