"""Alignment of the tokens that two tokenizers make of the same texts.

Where a token of both ends at the same byte, the text is cut; tokens between two cuts are a
group, and each token of one tokenizer is linked to all of the other's in its group. All
documents of a slice are merged in lockstep: one NumPy array holds every document's place
in both token lists, and each step moves all of them on.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triptych.llm.language_model import PATTERN
from triptych.llm.stored import stored
from triptych.llm.words import text_slices
from triptych.sources.storage import read_table

#: Vocabulary files in the folder of tokenizers: byte-level BPE, and pieces with byte fallback.
BYTE_LEVEL, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Linked id pairs that every task holds with their counts; the counts of rarer ones are joined.
FREQUENT_PAIRS = 1 << 21
#: Bytes of text whose documents are merged together.
SLICE_BYTES = 2 << 20
#: Longest text for the fast encoder, whose pattern search fails on a million blanks in a row.
LONG = 1 << 18


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: its own if printable, else the next from U+0100."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(0x100 + i): b for i, b in enumerate(others)}


class ByteLevel:
    """Encodes a space and the text with a byte-level BPE vocabulary."""

    def __init__(self, vocabulary: bytes):
        import tiktoken
        letters, self.vocabulary, self.slow = _byte_letters(), vocabulary, None
        content = json.loads(vocabulary)
        special = {t["content"] for t in content["added_tokens"]}
        ids = {bytes(map(letters.__getitem__, token)): i for token, i in content["model"]["vocab"].items() if token not in special}
        self.encoding = tiktoken.Encoding("byte level", pat_str=PATTERN, mergeable_ranks=ids, special_tokens={})
        self.bytes = [b""] * (max(ids.values()) + 1)
        for token, i in ids.items():
            self.bytes[i] = token

    def encode(self, text: str) -> list[int]:
        if len(text) <= LONG:
            return self.encoding.encode_ordinary(" " + text)
        if self.slow is None:
            from tokenizers import Tokenizer
            self.slow = Tokenizer.from_str(self.vocabulary.decode())
            self.slow.encode_special_tokens = True
        return self.slow.encode(" " + text, add_special_tokens=False).ids


class Pieces:
    """Encodes the text, to which the model adds a space, with a vocabulary of pieces."""

    def __init__(self, model: bytes):
        import sentencepiece
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        piece = self.model.id_to_piece
        self.bytes = [bytes([int(piece(i)[1:-1], 16)]) if self.model.is_byte(i) else piece(i).replace("▁", " ").encode() for i in range(self.model.vocab_size())]

    def encode(self, text: str) -> list[int]:
        return self.model.encode(text, num_threads=1)


def merge(ends: tuple[np.ndarray, np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """Walk the token lists A and B of all documents at once and return their groups in order.

    ``ends`` holds the byte where each token ends within its document, for all documents one
    after another, and the rows of ``sizes`` each document's numbers of tokens, which are not
    0. Each group is a row: the first and last token of A, then of B.
    """
    past = np.cumsum(sizes, axis=0).T
    at = past - sizes.T  # every document's current tokens, which overlap and so are linked
    groups = [np.zeros((2, 0), np.int64)]
    while at.shape[1]:
        links, cuts = [], []
        # no document can end before its longer rest is used up
        for _ in range((past - at).max(0).min()):
            a, b = ends[0][at[0]], ends[1][at[1]]
            links.append(at)
            cuts.append(a == b)
            at = at + (a <= b, b <= a)
        groups.append(np.concatenate(links, axis=1)[:, np.concatenate(cuts)])
        more = at[0] < past[0]
        at, past = at[:, more], past[:, more]
    last = np.sort(np.concatenate(groups, axis=1), axis=1)
    first = np.zeros_like(last)
    first[:, 1:] = last[:, :-1] + 1
    return np.stack([first[0], last[0], first[1], last[1]], axis=1)


def _within(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... for each of ``counts``, one after another."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def _digits(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The decimal digits of 0 to ``size`` - 1 and room for a separator, in rows of equal width, and their lengths."""
    texts = np.arange(size).astype("S")
    rows = np.zeros((size, texts.dtype.itemsize + 1), np.uint8)
    rows[:, :-1] = texts.view(np.uint8).reshape(size, -1)
    return rows, (rows > 0).sum(1)


class Aligner:
    """Aligns slices of texts; made once for each task."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        self.sides = ByteLevel(byte_level), Pieces(pieces)
        self.lengths = [np.array(list(map(len, side.bytes)), np.int64) for side in self.sides]
        self.digits, self.widths = _digits(max(map(len, self.lengths)))

    def _encoded(self, texts: list[str]) -> list[list[np.ndarray]]:
        """Ids by A and by B of each text."""
        out, nothing = [], np.zeros(0, np.int32)
        for text in texts:
            ids = [side.encode(text) if text else [] for side in self.sides]
            whole = (" " + text).encode()
            same = text and all(b"".join(map(side.bytes.__getitem__, i)) == whole for side, i in zip(self.sides, ids, strict=True))
            out.append([np.array(i, np.int32) for i in ids] if same else [nothing, nothing])
        return out

    def _written(self, ids: list[np.ndarray], groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All groups as ``a1,a2|b1;a3|b2`` in bytes, and where each group begins (and the end)."""
        a_first, a_last, b_first, b_last = groups.T
        symbols = np.concatenate(ids)
        # a group's tokens of A stand before its tokens of B
        counts = groups[:, 1::2] - groups[:, ::2] + 1
        starts = np.stack([a_first, b_first + len(ids[0])], axis=1)
        order = np.repeat(starts.ravel(), counts.ravel()) + _within(counts.ravel())
        after = np.full(len(symbols), ord(","), np.uint8)
        after[a_last], after[b_last + len(ids[0])] = ord("|"), ord(";")
        rows, widths = self.digits[symbols[order]], self.widths[symbols[order]]
        rows[np.arange(len(rows)), widths] = after[order]
        tokens = np.concatenate([[0], np.cumsum(counts.sum(1))])
        return rows[rows > 0], np.concatenate([[0], np.cumsum(widths + 1)])[tokens]

    def align(self, texts: list[str]) -> dict[str, np.ndarray | list]:
        """Columns of the documents: token, group and link counts, digests, and each one's distinct linked id pairs."""
        encoded, n = self._encoded(texts), len(texts)
        sizes = np.array([[len(a), len(b)] for a, b in encoded], np.int64).reshape(n, 2)
        ids = [np.concatenate([np.zeros(0, np.int32), *(own[side] for own in encoded)]) for side in (0, 1)]
        ends, starts = [], np.cumsum(sizes, axis=0) - sizes
        for side in (0, 1):
            total = np.concatenate([[0], np.cumsum(self.lengths[side][ids[side]])])
            ends.append(total[1:] - np.repeat(total[starts[:, side]], sizes[:, side]))
        filled = sizes[:, 0] > 0
        groups = merge((ends[0], ends[1]), sizes[filled])
        document = np.repeat(np.arange(n), sizes[:, 0])[groups[:, 0]]
        written, at = self._written(ids, groups)
        first_group = np.searchsorted(document, np.arange(n + 1))
        text, digests = written.tobytes(), []
        for i in range(n):
            own = text[at[first_group[i]]:at[first_group[i + 1]] - 1] if filled[i] else b""
            digests.append(hashlib.sha256(own).hexdigest() if own else "")
        # all pairs of a group's tokens
        b_count = groups[:, 3] - groups[:, 2] + 1
        links = (groups[:, 1] - groups[:, 0] + 1) * b_count
        place, group = _within(links), np.repeat(np.arange(len(groups)), links)
        a, b = groups[group, 0] + place // b_count[group], groups[group, 2] + place % b_count[group]
        width = [len(size) for size in self.lengths]
        keys, times = np.unique((document[group] * width[0] + ids[0][a]) * width[1] + ids[1][b], return_counts=True)
        held, pair = np.divmod(keys, width[0] * width[1])
        return {"n_a": sizes[:, 0], "n_b": sizes[:, 1], "n_groups": np.diff(first_group), "n_links": np.bincount(document, links, n).astype(np.int64),
                "groups_sha256": digests, "pairs": pair, "times": times, "held": np.searchsorted(held, np.arange(n + 1))}


_COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


def _aligned(byte_level: bytes, pieces: bytes):
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(byte_level, pieces)
        for batch in batches:
            for start, end, *_ in text_slices(batch.column("text"), SLICE_BYTES):
                part = batch.slice(start, end - start)
                out = aligner.align([t or "" for t in part.column("text").to_pylist()])
                lists = [pa.ListArray.from_arrays(pa.array(out["held"], pa.int32()), pa.array(out[name], kind)) for name, kind in (("pairs", pa.int64()), ("times", pa.int32()))]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *(pa.array(out[c], pa.int64()) for c in _COUNTS), pa.array(out["groups_sha256"], pa.string()), *lists],
                                                 names=["doc_id", *_COUNTS, "groups_sha256", "pairs", "times"])
    return align


_KEPT = ["row", "doc_id", *_COUNTS, "groups_sha256"]


def _looked_up(frequent):
    """Add up the counts of each row's pairs, and hand on those that are not in the table."""
    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts, best = frequent.value
        for batch in batches:
            lists, times = batch.column("pairs"), batch.column("times").flatten().to_numpy()
            own = lists.flatten().to_numpy()
            ends = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)
            at = np.minimum(np.searchsorted(pairs, own), len(pairs) - 1)
            known = pairs[at] == own
            total = lambda values: np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[ends])
            rare = pa.array(np.concatenate([[0], np.cumsum(~known)])[ends], pa.int32())
            yield pa.RecordBatch.from_arrays([
                *map(batch.column, _KEPT), pa.array(total(times * (best[at] & known))), pa.array(total(times * counts[at] * known)),
                pa.ListArray.from_arrays(rare, pa.array(own[~known])), pa.ListArray.from_arrays(rare, pa.array(times[~known]))],
                names=[*_KEPT, "n_best", "count_sum", "rare", "rare_times"])
    return look_up


def align_tokens(documents: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Align the tokens of each text of ``documents(doc_id, text)`` by two vocabulary files.

    A is the byte-level vocabulary at the path ``byte_level``, which encodes a space and the
    text; B is the model of pieces at ``pieces``, which adds the space itself. Strings of
    special tokens are plain text. Null and empty texts have no tokens, nor have those that
    the tokens of A or B don't spell out byte by byte. Repeated rows count each, and doc_id
    may be null. Other columns are ignored, and an empty table gives an empty table.

    Returns ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256``. The
    count of a pair of ids is the number of documents that link it. ``count_sum`` adds it up
    over a document's links, and ``n_best`` is the number of links whose count is the highest
    that their A id has, ties included. The digest is that of the groups, written
    ``a1,a2|b1;a3|b2,b3``, and '' without tokens.
    """
    spark = documents.sparkSession
    with open(byte_level, "rb") as a, open(pieces, "rb") as b:
        files = a.read(), b.read()
    kind = dict(documents.dtypes)["doc_id"]
    aligned = stored(documents.select("doc_id", "text").mapInArrow(
        _aligned(*files), f"doc_id {kind}, {', '.join(f'{c} long' for c in _COUNTS)}, groups_sha256 string, pairs array<bigint>, times array<int>")
        .withColumn("row", F.monotonically_increasing_id()), "aligned")
    second = len(Pieces(files[1]).bytes)
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n")).withColumn("a", F.floor(F.col("pair") / second))
    counts = stored(counts, "pair-counts")
    # one row for each id of A, so no more than the vocabulary has
    highest = F.broadcast(counts.groupBy("a").agg(F.max("n").alias("highest")))
    judged = counts.join(highest, "a").select("pair", "n", (F.col("n") == F.col("highest")).alias("best"))
    # how many pairs occur in 1, 2, 4, 8, ... documents
    held, least = 0, 0
    for r in sorted(counts.groupBy(F.floor(F.log2("n")).alias("power")).agg(F.count("*").alias("pairs")).collect(), key=lambda r: -r.power):
        held += r.pairs
        if held > FREQUENT_PAIRS:
            least = 2 ** (r.power + 1)
            break
    table = judged.where(F.col("n") >= least).toArrow()
    order = np.argsort(table["pair"].to_numpy())
    nothing = {"pair": -1, "n": 0, "best": False}  # so that the table is never empty
    frequent = spark.sparkContext.broadcast(tuple(np.append(nothing[c], table[c].to_numpy()[order]) for c in nothing))
    own = f"row long, doc_id {kind}, {', '.join(f'{c} long' for c in _COUNTS)}, groups_sha256 string, n_best long, count_sum long"
    summed = aligned.mapInArrow(_looked_up(frequent), f"{own}, rare array<bigint>, rare_times array<int>")
    if least:
        summed = stored(summed, "sums")
        rare = (summed.select("row", F.explode(F.arrays_zip("rare", "rare_times")).alias("one")).join(judged.where(F.col("n") < least), F.col("one.rare") == F.col("pair"))
                .groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("one.rare_times")).otherwise(0)).alias("more_best"), F.sum(F.col("n") * F.col("one.rare_times")).alias("more")))
        more = lambda name, by: (F.col(name) + F.coalesce(by, F.lit(0))).alias(name)
        summed = summed.join(rare, "row", "left").select(*_KEPT, more("n_best", "more_best"), more("count_sum", "more"))
    return summed.select("doc_id", *_COUNTS, "n_best", "count_sum", "groups_sha256")


def aligned_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Align the tokens of the ``documents`` table; ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return align_tokens(read_table(spark, tables_dir, "documents"), os.path.join(folder, BYTE_LEVEL), os.path.join(folder, PIECES))
