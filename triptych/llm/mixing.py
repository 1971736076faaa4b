"""Mixing sources to target weights by hash thresholds.

Every document has a hash. A source's budget becomes a threshold below which its documents
are taken, so nothing is sorted and reruns agree. Token sums by hash bucket show in which
bucket the budget runs out, and only that bucket is divided again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from triptych.llm.stored import stored
from triptych.sources.storage import read_table

#: Weights of the sources in order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: The mix's size as a share of all documents, and the most copies of one document.
SHARE, COPIES = 1.5, 2
#: Bits of the hash that each division of a bucket uses, and how often buckets are divided.
BITS, DIVISIONS = 10, 3
#: Sources whose one row each is sent to all tasks at most; beyond that, documents are shuffled to them.
BROADCAST_ROWS = 500_000


def word_count(text: Column) -> Column:
    """The number of words, separated by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """Divide ``share`` of all words among the rows of ``sizes(source, source_size)`` by weight.

    No target is above ``COPIES`` times its source's size; what a source can't take goes to
    the others by weight. Adds ``target``. There is one row per source, and null is the last.
    """
    everything = Window.partitionBy()
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    weighted = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(place, F.lit(len(weights))) + 1)).withColumn("most", COPIES * F.col("source_size").cast("double"))
    fullest = Window.orderBy(F.col("most") / F.col("weight"), "weight", F.col("source").isNull(), "source")
    # the share of a unit of weight if this source and all fuller ones take by weight and the rest take their most
    left = share * F.sum("source_size").over(everything) - F.sum("most").over(fullest.rowsBetween(Window.unboundedPreceding, Window.currentRow)) + F.col("most")
    unit = left / F.sum("weight").over(fullest.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = weighted.withColumn("unit", unit).withColumn("open", F.when(F.col("most") > F.col("unit") * F.col("weight"), F.struct(F.col("most") / F.col("weight"), "unit")))
    return level.withColumn("unit", F.min("open").over(everything)["unit"]).select(
        "source", "source_size", F.least("most", F.coalesce(F.col("unit") * F.col("weight"), "most")).alias("target"))


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, keep: tuple[str, ...] = ()) -> DataFrame:
    """Choose how often each row of ``documents(doc_id, text, source)`` enters the mix.

    A source below its target is taken whole once, and again as far as the target reaches.
    Null texts have no words and are never taken. Null sources are a source of their own.
    Rows that repeat a doc_id within a source are taken together. Of the other columns, those named in ``keep`` are returned, too.

    Returns ``doc_id, source, size, source_size, target, copies, taken`` for each row;
    ``taken`` is ``size`` times ``copies``.
    """
    name = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))  # never null, for joins
    bits = BITS * DIVISIONS
    sized = stored(documents.select("doc_id", "source", name.alias("key"), word_count(F.col("text")).alias("size"),
                                    F.pmod(F.xxhash64("doc_id", "source"), F.lit(1 << bits)).alias("hash"), *keep), "sized")
    targets = stored(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share).withColumn("key", name), "targets")
    small = F.broadcast if targets.count() <= BROADCAST_ROWS else lambda rows: rows
    # words to take of the last, partial copy, beyond the buckets already below the threshold
    limits = targets.select("key", F.when(F.col("target") >= F.col("source_size"), F.col("target") - F.col("source_size")).otherwise(F.col("target")).alias("left"), F.lit(0).cast("long").alias("below"))
    for division in range(DIVISIONS):
        width = 1 << (bits - BITS * (division + 1))
        inside = sized if division == 0 else sized.join(small(limits), "key").where(f"hash >= below AND hash < below + {width << BITS}")
        buckets = inside.groupBy("key", F.floor(F.col("hash") / width).alias("bucket")).agg(F.sum("size").alias("words"))
        running = buckets.join(small(limits), "key").withColumn("total", F.sum("words").over(Window.partitionBy("key").orderBy("bucket")))
        # the last division takes the bucket, too, if that comes nearer to the target
        reached = F.col("total") - (F.col("words") / 2 if division == DIVISIONS - 1 else 0) <= F.col("left")
        passed = running.groupBy("key").agg(
            F.max(F.when(reached, F.col("total"))).alias("spent"), F.max(F.when(reached, F.col("bucket") + 1)).alias("after"), F.min(F.when(~reached, F.col("bucket"))).alias("cut"))
        limits = stored(limits.join(passed, "key", "left").select(
            "key", (F.col("left") - F.coalesce("spent", F.lit(0))).alias("left"),
            F.coalesce(F.col("cut") * width, F.col("after") * width, "below").alias("below")), "limits")
    # one document more or less closes most of the gap that a long document leaves at the threshold
    inside = F.col("hash") < F.col("below")
    gap = F.abs(F.col("left") - F.when(inside, -F.col("size")).otherwise(F.col("size")))
    last = (sized.join(small(limits), "key").where(gap < F.abs("left")).groupBy("key").agg(F.min(F.struct(gap.alias("gap"), "hash", "doc_id")).alias("last"))
            .select("key", F.col("last.hash").alias("changed")))
    whole = (F.col("target") >= F.col("source_size")).cast("long")
    taken = inside != F.coalesce(F.col("hash") == F.col("changed"), F.lit(False))
    copies = F.when(F.col("size") == 0, 0).otherwise(F.least(F.lit(COPIES), whole + taken.cast("long")))
    return (sized.join(small(targets.drop("source")), "key").join(small(limits.select("key", "below")), "key").join(small(last), "key", "left").withColumn("copies", copies.cast("long"))
            .select("doc_id", "source", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"), *keep))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix the ``documents`` table to the default weights."""
    return mix_sources(read_table(spark, tables_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken")
