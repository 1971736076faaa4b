"""Benchmark passages in training documents, found through an FM-index of each shard.

A shard is a run of documents inside one task. Only runs of words that the benchmark also
uses can hold one of its windows, so the index covers those runs, as long as the shortest
window or longer. All windows are searched at once, backwards, word by word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triptych.llm.phrase_index import PhraseIndex
from triptych.llm.stored import stored
from triptych.llm.words import NON_ALPHANUMERIC, text_slices, word_bounds, word_hashes
from triptych.sources.storage import read_table

#: Consecutive item words that make a window.
WINDOW = 10
#: Bytes of benchmark text that every task holds at once; a larger benchmark takes several passes.
PASS_BYTES = 8 << 20
#: Words that one index covers, unless a single document has more.
SHARD_WORDS = 1 << 20

_FOUND = "n_words long, n_hit long, items array<string>, cleaned string"
#: What one part of the benchmark hands on to the next: first and last word of each hit span, and the items found.
_CARRIED = "spans_ array<long>, items_ array<string>"


class Windows:
    """The distinct windows of some benchmark items, as rows of word numbers."""

    def __init__(self, items: list[tuple[str, str]]):
        found, sizes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for _, _, raw, offsets in text_slices(pa.array([text for _, text in items], pa.string())):
            starts, ends, words = word_bounds(raw, offsets, NON_ALPHANUMERIC)
            found.append(word_hashes(raw, starts, ends))
            sizes.append(np.diff(words))
        hashes, size = np.concatenate(found), np.concatenate(sizes)
        self.words = np.unique(hashes)
        numbers = np.r_[np.zeros(WINDOW, np.int32), np.searchsorted(self.words, hashes).astype(np.int32) + 1]
        length = np.minimum(size, WINDOW)
        count = np.where(size > 0, size - length + 1, 0)
        owner = np.repeat(np.arange(len(size)), count)
        end = np.repeat(np.cumsum(size) - size + length - np.cumsum(count) + count, count) + np.arange(len(owner))
        rows = np.lib.stride_tricks.sliding_window_view(numbers, WINDOW)[end]  # the words up to each window's end
        rows = np.where(np.arange(WINDOW, 0, -1) <= length[owner, None], rows, 0)
        ids = np.array([str(item) for item, _ in items], object)
        self.phrases, which = np.unique(rows, axis=0, return_inverse=True)
        order = np.argsort(which, kind="stable")
        self.items = ids[owner[order]]
        self.first_item = np.searchsorted(which[order], np.arange(len(self.phrases) + 1))
        self.lengths = (self.phrases > 0).sum(1)
        self.known = np.zeros(1 << 16, bool)  # by the first bits of the hash
        self.known[(self.words >> np.uint64(48)).astype(np.int64)] = True

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each word, 0 if no item has it."""
        out = np.zeros(len(hashes), np.int64)
        maybe = np.flatnonzero(self.known[(hashes >> np.uint64(48)).astype(np.int64)])
        place = np.minimum(np.searchsorted(self.words, hashes[maybe]), len(self.words) - 1)
        same = self.words[place] == hashes[maybe]
        out[maybe[same]] = place[same] + 1
        return out


def _search(windows: Windows, numbers: np.ndarray, first_word: np.ndarray) -> tuple[np.ndarray, dict[int, set[str]]]:
    """Which words of a shard are inside a window, and the items found in each document."""
    hit = np.zeros(len(numbers) + 1, np.int64)
    items: dict[int, set[str]] = {}
    # runs of known words inside a document
    inside = np.append(numbers > 0, False)
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    opens[first_word[:-1][first_word[:-1] < len(numbers)]] |= inside[first_word[:-1][first_word[:-1] < len(numbers)]]
    begin = np.flatnonzero(opens)
    if not len(begin) or not len(windows.phrases):
        return hit[:-1] > 0, items
    gaps = np.flatnonzero(~inside)
    end = np.minimum(gaps[np.searchsorted(gaps, begin)], np.append(begin[1:], len(numbers)))
    long = end - begin >= windows.lengths.min()
    begin, size = begin[long], (end - begin)[long]
    if not len(begin):
        return hit[:-1] > 0, items
    place = np.cumsum(size + 1) - size - 1  # each run is followed by a gap
    text, source = np.zeros(int((size + 1).sum()), np.int64), np.zeros(int((size + 1).sum()), np.int64)
    spread = np.arange(int(size.sum())) - np.repeat(np.cumsum(size) - size, size)
    source[np.repeat(place, size) + spread] = np.repeat(begin, size) + spread
    text[np.repeat(place, size) + spread] = numbers[np.repeat(begin, size) + spread]
    phrase, start = PhraseIndex(text, len(windows.words)).occurrences(windows.phrases, windows.lengths)
    start = source[start]
    np.add.at(hit, start, 1)
    np.add.at(hit, start + windows.lengths[phrase], -1)
    document = np.searchsorted(first_word, start, "right") - 1
    for d, p in np.unique(np.stack([document, phrase], 1), axis=0).tolist():
        items.setdefault(d, set()).update(windows.items[windows.first_item[p]:windows.first_item[p + 1]])
    return np.cumsum(hit[:-1]) > 0, items


def _without(text: bytes, starts: np.ndarray, ends: np.ndarray, hit: np.ndarray) -> str:
    """The text without its spans of hit words; a span takes what stands between its words."""
    edges = np.flatnonzero(np.diff(np.r_[False, hit, False]))
    kept, at = [], 0
    for a, z in edges.reshape(-1, 2):
        kept.append(text[at:starts[a]])
        at = ends[z - 1]
    return b"".join([*kept, text[at:]]).decode("utf-8", "replace")


def _searcher(windows: Windows, clean: bool, first: bool, last: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Search for one part of the benchmark; the last part counts and cuts what all parts have hit."""
    def shard(parts: list[tuple], earlier: Iterator[tuple]) -> Iterator[tuple]:
        sizes = np.concatenate([np.diff(words) for _, _, words, _, _, _ in parts])
        first_word = np.concatenate([[0], np.cumsum(sizes)])
        hit, items = _search(windows, np.concatenate([numbers for *_, numbers in parts]), first_word)
        row = 0
        for starts, ends, words, raw, offsets, _ in parts:
            for i in range(len(offsets) - 1):
                own = hit[first_word[row]:first_word[row + 1]]
                spans, found = next(earlier)
                for a, z in zip(spans[::2], spans[1::2], strict=True):
                    own[a:z] = True
                found = sorted(items.get(row, set()).union(found))
                row += 1
                if not last:
                    yield np.flatnonzero(np.diff(np.r_[False, own, False])).tolist(), found
                    continue
                n_hit = int(own.sum())
                text = None
                if clean and n_hit:
                    a, z = words[i], words[i + 1]
                    text = _without(raw[offsets[i]:offsets[i + 1]].tobytes(), starts[a:z] - offsets[i], ends[a:z] - offsets[i], own)
                yield len(own), n_hit, found, text

    kinds = (pa.int64(), pa.int64(), pa.list_(pa.string()), pa.string()) if last else (pa.list_(pa.int64()), pa.list_(pa.string()))
    names = ["n_words", "n_hit", "items", "cleaned"] if last else ["spans_", "items_"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            earlier = repeat(((), ())) if first else zip(batch.column("spans_").to_pylist(), batch.column("items_").to_pylist(), strict=True)
            out: list[tuple] = []
            parts, held = [], 0
            for _, _, raw, offsets in text_slices(batch.column("text")):
                starts, ends, words = word_bounds(raw, offsets, NON_ALPHANUMERIC)
                parts.append((starts, ends, words, raw, offsets, windows.numbers(word_hashes(raw, starts, ends)) if len(windows.words) else np.zeros(len(starts), np.int64)))
                held += len(starts)
                if held >= SHARD_WORDS:
                    out += shard(parts, earlier)
                    parts, held = [], 0
            if parts:
                out += shard(parts, earlier)
            found = [pa.array([row[i] for row in out], kind) for i, kind in enumerate(kinds)]
            own = batch.num_columns - (0 if first else 2)
            yield pa.RecordBatch.from_arrays([*batch.columns[:own], *found], names=[*batch.schema.names[:own], *names])

    return run


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame, clean: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Search every text of ``documents(doc_id, text)`` for windows of ``benchmark(item_id, text)``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z
    lower-cased. A window is ten consecutive words of an item, or all words of a shorter
    one; an item without words has none.

    Returns ``doc_id, text, n_words, n_hit, items, cleaned`` for each row: the document's
    words, those inside a window, and the ids of the items found. With ``clean``,
    ``cleaned`` is the text without the words hit, or null if none is. Null texts have no
    words. Repeated rows are searched separately, and repeated items count once. Of the
    other columns, those named in ``keep`` are returned, too. A benchmark of more than ``PASS_BYTES`` is searched for in
    parts, each in the whole texts, with the same results.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), F.coalesce("text", F.lit("")).alias("text"))
    total = items.agg(F.sum(F.octet_length("text") + 32)).first()[0] or 0
    passes = int(total // PASS_BYTES) + 1
    columns = documents.select("doc_id", "text", *keep)
    schema, out = columns._jdf.schema().toDDL(), columns
    for part in range(passes):
        own = items if passes == 1 else items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == part)
        windows = Windows([(r.item_id, r.text) for r in own.distinct().collect()])
        last = part == passes - 1
        out = out.mapInArrow(_searcher(windows, clean, part == 0, last), f"{schema}, {_FOUND if last else _CARRIED}")
        if not last:  # or a task would hold all parts at once
            out = stored(out, "searched")
    return out


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each row of ``documents`` repeats the ``benchmark`` table, and a digest of the items it repeats."""
    found = find_benchmark_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
