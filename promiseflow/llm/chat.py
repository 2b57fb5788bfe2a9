"""Conversations as training texts: one example for every assistant turn.

An example holds all turns before the reply as context, then the reply, and only
the reply is trainable. Turns are marked with control strings; where a role or
text contains a control string itself, a backslash after its first character
makes it harmless, and reading back takes that backslash away again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promiseflow.session import ship_package

BEGIN, END = "<|im_start|>", "<|im_end|>"
#: Code points of formatted text that a task holds before it sends them on.
HELD = 4 << 20
#: Control strings of this and other common templates, after their first character.
_TAILS = r"\|im_start\|>|\|im_end\|>|\|endoftext\|>|/?s>|/?INST\]"
_CONTROL = re.compile(rf"([<\[]\\*)({_TAILS})")
_ESCAPED = re.compile(rf"([<\[]\\*)\\({_TAILS})")
_TURN = re.compile(rf"{re.escape(BEGIN)}(.*?)\n(.*?){re.escape(END)}\n", re.DOTALL)


def escape(text: str) -> str:
    """The text without working control strings."""
    return _CONTROL.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return _ESCAPED.sub(r"\1\2", text)


def _role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _read_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def read_turns(example: str) -> list[tuple[str, str]]:
    """Role and text of every turn of a formatted example."""
    return [(_read_role(role), unescape(text)) for role, text in _TURN.findall(example)]


def chat_examples(turns: DataFrame) -> DataFrame:
    """Format conversations (conv_id, turn, role, text) as training examples.

    Per assistant turn one row: conv_id, example (from 0), text, and loss_start
    and loss_end, the code points of the reply in it. If a conversation doesn't
    end with an assistant turn, a last row without loss span holds it whole, so
    no turn is lost. Null roles and texts count as empty. Turns follow each
    other by turn, nulls last, then role and text; repeated rows are turns of
    their own. Rows without conv_id form one conversation. The examples of a
    conversation stand together in one partition, in order.
    """
    ship_package(turns.sparkSession)
    order = ["conv_id", F.col("turn").asc_nulls_last(), "role", "text"]
    kind = turns.schema["conv_id"].dataType.simpleString()

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, context, number, open_turns = (), "", 0, False
        for batch in batches:
            rows: list[tuple] = []
            held = 0
            for conv, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if now != (conv,):
                    if open_turns:
                        rows.append((*now, number, context, None, None))
                    now, context, number, open_turns = (conv,), "", 0, False
                context += f"{BEGIN}{_role(role or '')}\n"
                start = len(context)
                context += escape(text or "")
                stop = len(context)
                context += f"{END}\n"
                open_turns = role != "assistant"
                if not open_turns:
                    rows.append((conv, number, context, start, stop))
                    number += 1
                    held += len(context)
                if held > HELD:
                    yield as_batch(rows)
                    rows, held = [], 0
            yield as_batch(rows)
        if open_turns:
            yield as_batch([(*now, number, context, None, None)])

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in rows], schema)

    schema = pa.schema([("conv_id", pa.int64() if kind == "bigint" else pa.int32() if kind == "int" else pa.string()),
                        ("example", pa.int64()), ("text", pa.string()), ("loss_start", pa.int64()), ("loss_end", pa.int64())])
    return (turns.repartition("conv_id").sortWithinPartitions(*order).select("conv_id", "role", "text")
            .mapInArrow(formatted, f"conv_id {kind}, example bigint, text string, loss_start bigint, loss_end bigint"))


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Read formatted examples back into one row per conversation.

    Takes the output of ``chat_examples`` as it comes, without moving it.
    ``turns_sha256`` covers role, newline, text and newline of every turn;
    ``loss_sha256`` the trainable text of all examples in order.
    """
    import hashlib

    kind = examples.schema["conv_id"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

        def close() -> list:
            turns = read_turns(last)
            whole = "".join(f"{role}\n{text}\n" for role, text in turns)
            return [*now, len(turns), hashlib.sha256(whole.encode()).hexdigest(), loss_chars, loss.hexdigest(), chars]

        now, last, loss, loss_chars, chars = (), "", hashlib.sha256(), 0, 0
        for batch in batches:
            rows = []
            for conv, _, text, start, stop in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if now != (conv,):
                    if now:
                        rows.append(close())
                    now, loss, loss_chars, chars = (conv,), hashlib.sha256(), 0, 0
                last = text
                chars += len(text)
                if start is not None:
                    reply = unescape(text[start:stop])
                    loss.update(reply.encode())
                    loss_chars += len(reply)
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types(batch), strict=True)], names)
        if now:
            yield pa.RecordBatch.from_arrays([pa.array([c], t) for c, t in zip(close(), types(batch), strict=True)], names)

    def types(batch: pa.RecordBatch) -> list[pa.DataType]:
        return [batch.schema.field(0).type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

    return examples.select("conv_id", "example", "text", "loss_start", "loss_end").mapInArrow(
        read, f"conv_id {kind}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint")
