"""Near-duplicate documents by bottom-k sketches of their word shingles.

Every document is the set of its distinct five-word shingles, and a sketch keeps the
``k`` smallest hash values of that set. Documents whose sketches share a value meet in
that value's inverted list. The sketch of two documents' union estimates their
similarity, and the pairs that pass are confirmed on the full sets.

Sketches of similar sets share several values, so each set can leave out its most common
ones: the rarest value that two similar sets share is listed for both. A passage that many
texts quote therefore makes no list unless it is a large part of them. Sets that are still
in long lists are listed anew, by the rarest of all their shingles.

Equal sets are one class and are compared once. A long list is not paired up: its most
typical member is compared with the others, so the work is linear in the list. Those
that are not similar to it can still be similar to another member. If ``x`` and ``u`` are
similar, then either both share at least ``3/7 * (|x| + |u|)`` shingles with the typical
member, or the two share a shingle that it lacks (at a threshold of 3/4). The first are
found by size, the second by lists of the remaining shingles, which are treated in the
same way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triptych.llm.components import connected_components
from triptych.llm.stored import stored
from triptych.llm.words import SPACES, mix, runs_of, text_slices, word_bounds, word_hashes
from triptych.sources.storage import read_table

#: Words in a shingle.
SHINGLE = 5
#: Values that a sketch keeps.
SKETCH = 32
#: Values that the sketches of two similar long texts have in common, but for a few of a billion pairs.
COMMON = 9
#: Members of a list that are compared in pairs; longer lists go by their typical member.
PAIRED = 24
#: Times that long lists are split anew before their members are compared in pairs.
LEVELS = 2

#: Document ids that are sent to all tasks at most, 16 bytes each; beyond that, texts are shuffled to them.
BROADCAST_ROWS = 1_000_000

#: Least number of values that a set's sketch shares with that of any similar set; exact for short texts.
_SHARED_VALUES = f"least(ceil(0.75 * n), greatest({COMMON}, {SKETCH} - floor(n / 3)))"
#: Least number of shingles that a set shares with any similar set.
_SHARED_SHINGLES = "ceil(0.75 * n)"

_SIMILAR = "100 * shared >= 75 * (n_a + n_b - shared)"


def _document_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text, sorted as signed numbers like Spark's; see :func:`near_duplicates` for short texts."""
    for first, last, raw, offsets in text_slices(column):
        starts, ends, words = word_bounds(raw, offsets, SPACES)
        hashes = word_hashes(raw, starts, ends)
        shingles = runs_of(hashes, SHINGLE)
        for a, z in zip(words[:-1].tolist(), words[1:].tolist(), strict=True):
            if z - a >= SHINGLE:
                found = np.sort(shingles[a:z - SHINGLE + 1].view(np.int64)).view(np.uint64)
                yield found[np.r_[True, found[1:] != found[:-1]]]
            else:
                yield runs_of(hashes[a:z], z - a) + np.uint64(z - a) if z > a else hashes[:0]


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n, class_id, sketches = [], [], []
        for found in _document_sets(batch.column(1)):
            n.append(len(found))
            places = np.arange(1, len(found) + 1, dtype=np.uint64)
            class_id.append(int(mix(np.array([np.bitwise_xor.reduce(mix(found + places)) + np.uint64(len(found))], np.uint64)).view(np.int64)[0]))
            sketches.append(found[:SKETCH].view(np.int64))
        ends = np.cumsum([0, *map(len, sketches)], dtype=np.int32)
        values = np.concatenate(sketches) if sketches else np.zeros(0, np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(n, pa.int64()), pa.array(class_id, pa.int64()), pa.ListArray.from_arrays(pa.array(ends), pa.array(values))],
            names=["doc_id", "n_shingles", "class_id", "sketch"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [x.view(np.int64) for x in _document_sets(batch.column(1))]
        ends = np.cumsum([0, *map(len, sets)], dtype=np.int32)
        values = np.concatenate(sets) if sets else np.zeros(0, np.int64)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(pa.array(ends), pa.array(values))], names=["class_id", "shingles"])


def _pairs_in_lists(lists: DataFrame) -> DataFrame:
    """Pairs of members of each list that are in different groups and whose sizes allow a similarity of 3/4."""
    side = lambda name: lists.select("key", F.col("class_id").alias(name), F.col("n").alias(f"n_{name}"), F.col("group").alias(f"group_{name}"))
    return (side("a").join(side("b"), "key").where("a < b AND group_a <> group_b AND 4 * n_a >= 3 * n_b AND 4 * n_b >= 3 * n_a")
            .select("a", "b").distinct())


def _across_groups(lists: DataFrame, nodes: DataFrame) -> DataFrame:
    """Keep the lists whose members are in more than one group of ``nodes``; links within a group change nothing."""
    groups = lists.join(nodes.select(F.col("node").alias("class_id"), "component"), "class_id", "left").withColumn("group", F.coalesce("component", "class_id"))
    sizes = groups.groupBy("key").agg(F.count("*").alias("size"), F.min("group").alias("first"), F.max("group").alias("last")).where("first <> last")
    return groups.join(sizes, "key").select("key", "class_id", "n", "group", "size")


def _likely(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """Keep pairs whose union sketch does not rule out a similarity of 3/4.

    The sketch of the union is a random sample of it. Pairs stay unless fewer of its
    values are common than in all but a few of a billion similar pairs.
    """
    side = lambda name: sketches.select(F.col("class_id").alias(name), F.col("sketch").alias(f"sketch_{name}"))
    seen = pairs.join(side("a"), "a").join(side("b"), "b").select(
        "a", "b", F.array_intersect("sketch_a", "sketch_b").alias("common"),
        F.expr(f"slice(array_sort(array_union(sketch_a, sketch_b)), 1, {SKETCH})").alias("sample"))
    drawn = F.size("sample")
    return seen.where(F.size(F.array_intersect("common", "sample")) >= 0.75 * drawn - 2.75 * F.sqrt(drawn)).select("a", "b")


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Add the set sizes and the number of common shingles to ``pairs(a, b)``."""
    side = lambda name: sets.select(F.col("class_id").alias(name), F.col("shingles").alias(f"set_{name}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").select(
        "a", "b", F.size("set_a").alias("n_a"), F.size("set_b").alias("n_b"), F.size(F.array_intersect("set_a", "set_b")).alias("shared"),
        F.array_except("set_b", "set_a").alias("rest"))


def _ranked(values: DataFrame) -> DataFrame:
    """Gather the values of each set of ``values(class_id, n, value)`` that other sets have too, the rarest first.

    ``renown`` sums how often they occur: it is highest for the text that others were copied from.
    """
    uses = values.groupBy("value").agg(F.count("*").alias("uses")).where("uses > 1")
    return values.join(uses, "value").groupBy("class_id", "n").agg(
        F.sum("uses").alias("renown"), F.array_sort(F.collect_list(F.struct("uses", "value")))["value"].alias("common"))


def _lists(ranked: DataFrame, shared: str) -> DataFrame:
    """List each set by its values but for the most common ones, of which similar sets share more: ``key, class_id, n, size``."""
    values = ranked.select("class_id", "n", F.explode(F.expr(f"slice(common, 1, greatest(0, cast(size(common) - {shared} + 1 AS int)))")).alias("key"))
    return values.join(values.groupBy("key").agg(F.count("*").alias("size")).where("size > 1"), "key")


def _by_typical_member(lists: DataFrame, sets: DataFrame, ranked: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Compare each long list's typical member, that of most renown, with the others.

    Returns confirmed links, pairs still to compare because of their sizes, and lists by
    the shingles that the typical member lacks.
    """
    typical = lists.join(ranked.select("class_id", "renown"), "class_id").groupBy("key").agg(F.max(F.struct("renown", "class_id")).alias("top")).select("key", F.col("top.class_id").alias("a"))
    groups = lists.join(typical, "key").select("a", F.col("class_id").alias("b")).distinct()
    compared = stored(_compared(groups, sets).withColumn("linked", F.expr(_SIMILAR)), "compared")
    links = compared.where("linked AND a <> b").select("a", "b")

    sizes = compared.where("NOT linked AND 4 * shared >= 3 * n_b").select(
        "a", F.col("b").alias("u"), F.col("n_b").alias("n_u"), "shared", F.explode(F.expr("sequence(cast(ceil(0.75 * n_b) AS int), greatest(cast(ceil(0.75 * n_b) AS int), cast(floor((7 * shared - 3 * n_b) / 3) AS int)))")).alias("n_b"))
    other = compared.select("a", "b", "n_b", F.col("shared").alias("shared_b"))
    by_size = sizes.join(other, ["a", "n_b"]).where("u <> b AND 7 * least(shared, shared_b) >= 3 * (n_u + n_b)").select(F.least("u", "b").alias("a"), F.greatest("u", "b").alias("b")).distinct()

    # two similar sets share so many shingles that some are among the first of either rest;
    # with the rarest first, passages that many texts quote seldom make lists
    first = F.expr("size(rest) - greatest(1, cast(ceil(0.75 * n_b - shared) AS int)) + 1")
    ordered = F.when(F.col("common").isNull(), F.col("rest")).otherwise(F.concat(F.array_except("rest", "common"), F.array_intersect("common", "rest")))
    rests = (compared.where(first > 0).withColumnRenamed("b", "class_id").join(ranked.select("class_id", "common"), "class_id", "left")
             .select("a", "class_id", F.col("n_b").alias("n"), F.explode(F.slice(ordered, F.lit(1), first)).alias("value")))
    return links, by_size, rests.select(F.xxhash64("a", "value").alias("key"), "class_id", "n")


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Group near duplicates of ``documents(doc_id, text)``.

    A-Z is lower-cased, and words are separated by ASCII white space. A text of fewer
    than five words is one shingle. Two documents are linked if their sets have a Jaccard
    similarity of 0.75 or more; groups are the connected components.

    Returns ``doc_id, n_shingles, component_id, kept`` for each row: the size of its set,
    the smallest doc_id in its group, and whether this is that document. Null, empty and
    blank texts have no shingles and stay alone. Repeated rows are copies of each other.
    Other columns are ignored.
    """
    texts = documents.select("doc_id", "text")
    signed = stored(texts.mapInArrow(_sketches, "doc_id long, n_shingles long, class_id long, sketch array<bigint>"), "sketches")
    filled = signed.where("n_shingles > 0")
    classes = filled.groupBy("class_id").agg(F.min("doc_id").alias("doc_id"), F.min("n_shingles").alias("n"))
    sketches = stored(signed.join(classes.select("class_id", "doc_id", "n"), ["class_id", "doc_id"]).dropDuplicates(["class_id"])
                      .select("class_id", "doc_id", "n", "sketch"), "classes")

    values = sketches.select("class_id", F.col("n").cast("int").alias("n"), F.explode("sketch").alias("value"))
    lists = stored(_lists(_ranked(values), _SHARED_VALUES), "lists")
    alone = lists.where(F.col("size") <= PAIRED).withColumn("group", F.col("class_id"))
    pairs = stored(_likely(_pairs_in_lists(alone), sketches), "pairs")
    crowded = lists.where(F.col("size") > PAIRED).select("class_id", "n").distinct()

    needed = pairs.select(F.explode(F.array("a", "b")).alias("class_id")).unionByName(crowded.select("class_id")).distinct()
    chosen = stored(sketches.join(needed, "class_id", "left_semi").select("doc_id", "class_id"), "chosen")
    rows = texts.join(F.broadcast(chosen) if chosen.count() <= BROADCAST_ROWS else chosen, "doc_id")
    sets = stored(rows.select("class_id", "text").mapInArrow(_sets, "class_id long, shingles array<bigint>"), "sets")
    ranked = stored(_ranked(crowded.join(sets, "class_id").select("class_id", "n", F.explode("shingles").alias("value"))), "ranked")
    left = stored(_lists(ranked, _SHARED_SHINGLES), "left")
    links = _compared(pairs, sets).where(_SIMILAR).select("a", "b")
    for level in range(LEVELS):
        if left.isEmpty():
            break
        found, by_size, rest = _by_typical_member(left.where(F.col("size") > PAIRED), sets, ranked)
        nodes = connected_components(links.unionByName(found))
        short = left.where(F.col("size") <= PAIRED).select("key", "class_id", "n")
        left = stored(_across_groups(rest.unionByName(short), nodes), "left")
        compared_in_pairs = left if level == LEVELS - 1 else left.where(F.col("size") <= PAIRED)
        more = _likely(_pairs_in_lists(compared_in_pairs).unionByName(by_size).distinct(), sketches)
        links = nodes.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(_compared(more, sets).where(_SIMILAR).select("a", "b"))
        left = left.where(F.col("size") > PAIRED)

    nodes = connected_components(links)
    named = nodes.join(sketches.select(F.col("class_id").alias("node"), "doc_id"), "node")
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    grouped = named.join(smallest, "component").select(F.col("node").alias("class_id"), "component_id")
    homes = sketches.select("class_id", "doc_id").join(grouped, "class_id", "left").select("class_id", F.coalesce("component_id", "doc_id").alias("component_id"))
    group = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return (signed.select("doc_id", "n_shingles", "class_id").join(homes, "class_id", "left")
            .select("doc_id", "n_shingles", group.alias("component_id"), F.coalesce(group == F.col("doc_id"), F.lit(True)).alias("kept")))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group the near duplicates of the ``documents`` table."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
