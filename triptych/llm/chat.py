"""Formatting conversations for training, with a mask of the text to learn.

A message's content is a list of typed parts. A visitor turns them into text, in which
images, audio and documents are placeholders in order, and records what each stands for
and how many tokens it takes. Control strings inside texts are escaped and can be restored.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN, SAYS, OVER = "<|turn|>", "<|says|>", "<|over|>"
PLACEHOLDERS = {"image": "<|image|>", "audio": "<|audio|>", "document": "<|document|>"}
#: Strings that chat templates use as marks; none is left whole in a text.
CONTROL = [TURN, SAYS, OVER, *PLACEHOLDERS.values(), "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|im_start|>", "<|im_end|>", "<|endoftext|>"]
#: Tokens of an image patch's side, of a second of audio and of a document's page.
PATCH, PER_SECOND, PER_PAGE = 28, 25, 800

PART = "struct<kind: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>"
ATTACHMENT = "struct<kind: string, uri: string, tokens: bigint>"

_TO_ESCAPE = re.compile("|".join([r"\\", *(f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in CONTROL)]))


def escape(text: str) -> str:
    """Double backslashes, and put a mark after the first character of every control string."""
    return _TO_ESCAPE.sub(lambda m: r"\\" if m[0] == "\\" else m[0] + r"\!", text)


def restore(text: str) -> str:
    """Undo :func:`escape`."""
    return re.sub(r"\\([\\!])", lambda m: "\\" if m[1] == "\\" else "", text)


class PartVisitor:
    """Flattens the parts of a message, one method for each kind."""

    def __init__(self) -> None:
        self.pieces: list[str] = []
        self.attachments: list[dict] = []

    def visit(self, part: dict) -> None:
        getattr(self, f"visit_{part['kind'] or 'text'}", self.visit_text)(part)

    def visit_text(self, part: dict) -> None:
        self.pieces.append(escape(part["text"] or ""))

    def _attach(self, part: dict, tokens: int) -> None:
        self.pieces.append(PLACEHOLDERS[part["kind"]])
        self.attachments.append({"kind": part["kind"], "uri": part["uri"], "tokens": tokens})

    def visit_image(self, part: dict) -> None:
        self._attach(part, math.ceil((part["width"] or 1) / PATCH) * math.ceil((part["height"] or 1) / PATCH))

    def visit_audio(self, part: dict) -> None:
        self._attach(part, math.ceil((part["seconds"] or 0) * PER_SECOND))

    def visit_document(self, part: dict) -> None:
        self._attach(part, (part["pages"] or 1) * PER_PAGE)


def _flatten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("uri", pa.string()), ("tokens", pa.int64())]))
    for batch in batches:
        texts, attachments = [], []
        for parts in batch.column("parts").to_pylist():
            visitor = PartVisitor()
            for part in parts or ():
                if part:
                    visitor.visit(part)
            texts.append("".join(visitor.pieces))
            attachments.append(visitor.attachments)
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(texts, pa.string()), pa.array(attachments, kind)], names=["conv_id", "turn", "role", "content", "attachments"])


def _assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        formatted, masks = [], []
        for turns in batch.column("turns").to_pylist():
            pieces, mask, at = [], [], 0
            for turn in turns:
                head = TURN + escape(turn["role"] or "") + SAYS
                if turn["role"] == "assistant":
                    mask.append({"start": at + len(head), "length": len(turn["content"])})
                pieces += [head, turn["content"], OVER]
                at += len(head) + len(turn["content"]) + len(OVER)
            formatted.append("".join(pieces))
            masks.append(mask)
        span = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.array(formatted, pa.string()), pa.array(masks, span), batch.column("attachments")], names=["conv_id", "formatted", "loss", "attachments"])


def format_conversations(messages: DataFrame) -> DataFrame:
    """One row per conversation of ``messages(conv_id, turn, role, parts)``; a column ``text`` does instead of ``parts``.

    ``parts`` is an array of :data:`PART`; unknown kinds and null count as text, and null
    texts are empty. Messages stand by turn, and those of one turn by role and text, nulls
    first; repeated rows stay. Null roles are empty. Other columns are ignored.

    Returns ``conv_id, formatted, loss, attachments``: the text, the spans of code points that
    hold the assistant's words, and the attachments in the order of their placeholders.
    """
    if "parts" not in messages.columns:
        plain = "array(named_struct('kind', 'text', 'text', text, 'uri', CAST(NULL AS string), 'width', CAST(NULL AS int), 'height', CAST(NULL AS int), 'seconds', CAST(NULL AS double), 'pages', CAST(NULL AS int)))"
        messages = messages.withColumn("parts", F.expr(plain))
    flat = messages.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "parts").mapInArrow(_flatten, f"conv_id long, turn long, role string, content string, attachments array<{ATTACHMENT}>")
    turns = flat.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", "role", "content", "attachments"))).alias("turns"))
    return turns.select("conv_id", F.expr("transform(turns, t -> struct(t.role AS role, t.content AS content))").alias("turns"), F.flatten("turns.attachments").alias("attachments")).mapInArrow(
        _assemble, f"conv_id long, formatted string, loss array<struct<start: bigint, length: bigint>>, attachments array<{ATTACHMENT}>")


def parse_conversation(formatted: str) -> list[tuple[str, str]]:
    """The ``(role, text)`` turns of a formatted conversation."""
    turns = [turn.split(SAYS) for turn in formatted.removesuffix(OVER).split(OVER)] if formatted else []
    return [(restore(head.removeprefix(TURN)), restore(text)) for head, text in turns]


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for formatted, loss in zip(batch.column("formatted").to_pylist(), batch.column("loss").to_pylist(), strict=True):
            turns = parse_conversation(formatted)
            told, learnt = hashlib.sha256(), [restore(formatted[s["start"]:s["start"] + s["length"]]) for s in loss]
            for role, text in turns:
                told.update(f"{role}\n{text}\n".encode())
            rows.append((len(turns), told.hexdigest(), sum(map(len, learnt)), hashlib.sha256("".join(learnt).encode()).hexdigest(), len(formatted)))
        kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *[pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]],
                                         names=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format ``conversations``, read the result back, and give digests of the turns and of the text to learn."""
    return format_conversations(conversations).select("conv_id", "formatted", "loss").mapInArrow(
        _digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
