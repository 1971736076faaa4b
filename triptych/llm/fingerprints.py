"""Fingerprints of texts by locally consistent parsing.

A text is cut into phrases again and again. Where a phrase begins depends only on a few
symbols around it, found by deterministic coin tossing: each symbol is labelled with the
lowest bit in which it differs from its left neighbour, a few times over, and phrases begin
at the largest labels. Phrases are named by their contents and are the next level's
symbols. Passages that two texts share are therefore cut alike and named alike wherever
they stand, except near their ends.

A fingerprint is the name of the whole text, then a sample of the names of its phrases.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from triptych.llm.stored import stored
from triptych.llm.words import mix, text_slices
from triptych.sources.storage import read_table

#: Phrases count from this level on. They span six bytes or so there; shorter ones are in texts of all kinds.
LEVEL = 2
#: Sampled phrase names of a fingerprint, one byte each; a power of two.
SAMPLED = 128
#: Bytes of a fingerprint that name the whole text.
WHOLE = 8

# what a symbol's place in its phrase and its repeats add to its name
_PLACE, _REPEAT = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def _labels(names: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Labels of 0 to 5 in which neighbours differ, as the names do."""
    label = names
    for _ in range(4):
        left = np.empty_like(label)
        left[1:] = label[:-1]
        left[first] = ~label[first]
        differ = label ^ left
        bit = np.bitwise_count((differ & (~differ + label.dtype.type(1))) - label.dtype.type(1))
        label = (2 * bit + ((label >> bit.astype(label.dtype)) & label.dtype.type(1)).astype(np.uint8)).astype(np.uint8)
    return label


def phrases(raw: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(level, names, texts)`` from level 1 up, with the number of the text that each phrase is in.

    ``raw`` holds the bytes of all texts and ``offsets`` where each begins, and the end. A
    text's last phrase spans all of it, and the text is in no higher level.
    """
    names, texts = raw, np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))
    level = 0
    while len(names):
        # repeats of a symbol become one symbol
        first = np.ones(len(names), bool)
        np.not_equal(texts[1:], texts[:-1], out=first[1:])
        begins = first.copy()
        begins[1:] |= names[1:] != names[:-1]
        at = np.flatnonzero(begins)
        repeats = np.diff(at, append=len(names))
        first, texts, names = first[at], texts[at], names[at]
        label = _labels(names, first)
        names = names + repeats.astype(np.uint64) * _REPEAT
        # phrases begin at the largest labels, but none at a text's second symbol, so every level is shorter
        begins = first.copy()
        begins[1:] |= (label[1:] > label[:-1]) & ~first[:-1]
        begins[:-1] &= first[:-1] | (label[:-1] > np.where(first[1:], 0, label[1:]))
        at = np.flatnonzero(begins)
        place = np.arange(len(names)) - np.repeat(at, np.diff(at, append=len(names)))
        names = mix(np.add.reduceat(mix(names + place.astype(np.uint64) * _PLACE), at))
        texts = texts[at]
        level += 1
        yield level, names, texts
        more = np.bincount(texts, minlength=len(offsets) - 1)[texts] > 1
        names, texts = names[more], texts[more]


def fingerprints(column: pa.Array) -> np.ndarray:
    """One row of ``WHOLE + SAMPLED`` bytes for each text; null and empty texts have zeros."""
    out = np.zeros((len(column), WHOLE + SAMPLED), np.uint8)
    for start, end, raw, offsets in text_slices(column):
        whole = np.zeros(end - start, np.uint64)
        least = np.full((end - start) * SAMPLED, np.iinfo(np.uint64).max)
        for level, names, texts in phrases(raw, offsets):
            whole[texts] = names  # the last level that a text is in has one phrase
            if level >= LEVEL:
                np.minimum.at(least, texts * SAMPLED + (names % np.uint64(SAMPLED)).astype(np.int64), mix(names))
        out[start:end, :WHOLE] = whole.astype(">u8").view(np.uint8).reshape(-1, WHOLE)
        out[start:end, WHOLE:] = np.where(least == np.iinfo(np.uint64).max, 0, least % np.uint64(255) + np.uint64(1)).reshape(-1, SAMPLED)
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The part of their phrases that the texts of two arrays of fingerprints share, row by row, from 0 to 1."""
    a_names, b_names = a[:, WHOLE:], b[:, WHOLE:]
    either = ((a_names > 0) | (b_names > 0)).sum(1)
    same = ((a_names == b_names) & (a_names > 0)).sum(1) / np.maximum(either, 1)
    common = np.maximum(same - 1 / 255, 0) / (1 - 1 / 255)  # one in 255 different names has the same byte
    return np.where((a[:, :WHOLE] == b[:, :WHOLE]).all(1), 1.0, 2 * common / (1 + common))


_COLUMNS = "n_chars long, edited_sha256 string, fingerprint binary, edited_fingerprint binary, near_edited double, near_next double"


def _compared(texts: list[str], following: list[str], own: np.ndarray, other: np.ndarray) -> list[pa.Array]:
    """The columns ``_COLUMNS`` of texts and the texts that follow them, whose fingerprints are ``own`` and ``other``."""
    edited = []
    for text, after in zip(texts, following, strict=True):
        n = len(text) // 4
        edited.append(text[:len(text) - n] + after[:n])
    changed = fingerprints(pa.array(edited, pa.large_string()))
    binary = lambda rows: pa.array([r.tobytes() for r in rows], pa.binary())
    return [pa.array(map(len, texts), pa.int64()), pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
            binary(own), binary(changed), pa.array(likeness(own, changed)), pa.array(likeness(own, other))]


def _in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each row with the next; the task's last row is left open, and its first text is told."""
    part, held, opening = TaskContext.get().partitionId(), None, None
    for batch in batches:
        if not len(batch):
            continue
        table = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks().to_batches()[0]
        texts = [t or "" for t in table.column("text").to_pylist()]
        opening = texts[0] if opening is None else opening
        held = table.slice(len(table) - 1)
        if len(table) > 1:
            n, own = len(table) - 1, fingerprints(table.column("text"))
            nothing = pa.nulls(n, pa.string())
            yield pa.RecordBatch.from_arrays([table.column("doc_id").slice(0, n), *_compared(texts[:-1], texts[1:], own[:-1], own[1:]), pa.array([part] * n, pa.int32()), nothing, nothing], names=_NAMES)
    if held is not None:
        empty = [pa.nulls(1, kind) for kind in (pa.int64(), pa.string(), pa.binary(), pa.binary(), pa.float64(), pa.float64())]
        yield pa.RecordBatch.from_arrays([held.column("doc_id"), *empty, pa.array([part], pa.int32()), pa.array([opening], pa.string()), pa.array([held.column("text")[0].as_py() or ""], pa.string())], names=_NAMES)


_NAMES = ["doc_id", *(c.split()[0] for c in _COLUMNS.split(", ")), "part", "opening", "closing"]


def _at_seams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sides = [batch.column("closing"), batch.column("opening")]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *_compared(*(s.to_pylist() for s in sides), *map(fingerprints, sides))], names=_NAMES[:-3])


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Fingerprint each row of ``documents(doc_id, text)`` and the same text with its last quarter replaced.

    The last ``floor(n_chars / 4)`` code points give way to the first as many (or all) of the
    next document's text, in ascending order of doc_id; the first follows the last. Rows that
    share a doc_id follow each other in an order of their texts, and null doc_ids come last.
    Null texts are empty. Equal texts have equal fingerprints. Other columns are ignored, and
    an empty table gives an empty table.

    Returns ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited,
    near_next``: the likeness of the document's fingerprint to that of the edited text and
    to that of the next document, from 0 to 1.
    """
    kind = dict(documents.dtypes)["doc_id"]
    # the row's number keeps one id or text with very many rows from being one task
    keys = [F.asc_nulls_last("doc_id"), F.asc("mark"), F.asc("row")]
    ordered = (documents.select("doc_id", "text", F.xxhash64("text").alias("mark"), F.monotonically_increasing_id().alias("row"))
               .repartitionByRange(*keys).sortWithinPartitions(*keys).select("doc_id", "text"))
    compared = stored(ordered.mapInArrow(_in_order, f"doc_id {kind}, {_COLUMNS}, part int, opening string, closing string"), "fingerprints")
    # each task's last row is followed by the next task's first; only the tasks' numbers are put in one place
    seams = compared.where("closing IS NOT NULL")
    tasks, every = Window.orderBy("part"), Window.partitionBy()
    after = seams.select("part").withColumn("next", F.coalesce(F.lead("part").over(tasks), F.min("part").over(every)))
    last = (seams.select("doc_id", "closing", "part").join(after, "part")
            .join(seams.select(F.col("part").alias("next"), "opening"), "next").select("doc_id", "closing", "opening")
            .mapInArrow(_at_seams, f"doc_id {kind}, {_COLUMNS}"))
    text = lambda name: F.lower(F.hex(name)).alias(name)
    return compared.where("closing IS NULL").select(*last.columns).unionByName(last).select(
        "doc_id", "n_chars", "edited_sha256", text("fingerprint"), text("edited_fingerprint"), "near_edited", "near_next")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint the ``documents`` table."""
    return fingerprint_documents(read_table(spark, tables_dir, "documents"))
