"""Word statistics of articles: frequent tokens, and a stored index for ranked search."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from triptych.functions.constants import constant_table

#: How soon repeats of a word stop to count, and how much long articles are held back.
SATURATION, LENGTH_SHARE = 1.2, 0.75


def _words(text: Column) -> Column:
    return F.filter(F.split(text, " "), lambda w: w != "")


def frequent_tokens_approx(articles: DataFrame, support: float = 0.0005) -> DataFrame:
    """Tokens that make up at least ``support`` of all tokens between spaces, with estimated counts.

    Counts come from a frequent-items sketch. Each task makes its own and they are merged,
    so no table of all tokens is held anywhere. No token of the wanted share is missed, an
    estimate is too high by a tenth of ``support`` at most, and tokens below 0.8 of it are
    never listed. Returns ``token, n_estimated, n_tokens``; the last is exact.
    """
    # the sketch's error is 3.5 over the tokens that it tracks
    tracked, most = math.ceil(35 / support), math.ceil(1 / (0.9 * support))
    tokens = articles.select(F.explode_outer(_words(F.col("text"))).alias("token")).where("token IS NOT NULL")
    counts = tokens.agg(F.expr(f"approx_top_k(token, {most}, {tracked})").alias("top"), F.count("*").alias("n_tokens"))
    return (counts.select(F.inline("top").alias("token", "n_estimated"), "n_tokens")
            .where(F.col("n_estimated") >= 0.9 * support * F.col("n_tokens")))


def write_search_index(articles: DataFrame, path: str) -> None:
    """Write the search index of the distinct ``articles(title, text)`` to the new folder ``path``.

    ``postings`` has a row for each word of each article with the word's weight there,
    which grows with its repeats and falls with the article's length. Rows are sorted by
    word and falling weight, so a search reads only the row groups of its words, and a very
    common word is spread over many files. ``words`` says in how many articles a word is,
    how rare that makes it, and its largest weight. Null texts are left out.
    """
    spark = articles.sparkSession
    marked = articles.where("text IS NOT NULL").select("title", "text", F.xxhash64("text").alias("mark"))
    sizes = marked.select("title", "mark", F.size(_words(F.col("text"))).alias("length")).distinct().agg(F.count("*").alias("n"), F.avg("length").alias("length")).first()
    mean = sizes["length"] or 1.0
    counted = (marked.dropDuplicates(["title", "mark"]).select("title", "mark", _words(F.col("text")).alias("words"))
               .select("title", "mark", F.size("words").alias("length"), F.explode("words").alias("word"))
               .groupBy("word", "title", "mark", "length").agg(F.count("*").alias("f")))
    held_back = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / mean)
    weighted = counted.select("word", "title", "mark", ((SATURATION + 1) * F.col("f") / (F.col("f") + held_back)).alias("weight"))
    order = ["word", F.desc("weight")]
    weighted.repartitionByRange(*order).sortWithinPartitions(*order).write.parquet(f"{path}/postings")
    rarity = F.log(1 + (sizes["n"] - F.col("n") + 0.5) / (F.col("n") + 0.5))
    words = spark.read.parquet(f"{path}/postings").groupBy("word").agg(F.count("*").alias("n"), F.max("weight").alias("most"))
    words.withColumn("rarity", rarity).repartitionByRange("word").sortWithinPartitions("word").write.parquet(f"{path}/words")


def search_articles(spark: SparkSession, path: str, queries: Sequence[str], k: int = 10) -> DataFrame:
    """The ``k`` best articles of the index at ``path`` for each query of words between spaces.

    An article's score adds up rarity times weight of the query's words in it; ties go by
    title, null first. The ``k``-th best score by a query's strongest word alone is reached
    anyway. Words that can't lift an article to it even together are only looked up in
    articles that have one of the other words, so very common words cost no sort.

    Returns ``query, rank, title, score``.
    """
    wanted = {q: sorted({w for w in q.split(" ") if w}) for q in queries}
    every = sorted({w for own in wanted.values() for w in own})
    words = {r["word"]: r for r in spark.read.parquet(f"{path}/words").where(F.col("word").isin(every)).collect()}
    # each query's words by the most that they can add, largest first
    ranked = {q: sorted((w for w in own if w in words), key=lambda w: -words[w]["rarity"] * words[w]["most"]) for q, own in wanted.items()}
    schema = [("query", "string"), ("word", "string"), ("rarity", "double")]

    def scored(chosen: dict[str, list[str]]) -> DataFrame:
        """What each word adds to each article's score, for the queries' chosen words."""
        rows = [(q, w, words[w]["rarity"]) for q, own in chosen.items() for w in own]
        postings = spark.read.parquet(f"{path}/postings").where(F.col("word").isin(sorted({w for _, w, _ in rows})))
        return postings.join(F.broadcast(constant_table(spark, rows, schema)), "word").select("query", "title", "mark", (F.col("rarity") * F.col("weight")).alias("part"))

    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("part")))
    reached = {r["query"]: r["part"] for r in scored({q: own[:1] for q, own in ranked.items()}).withColumn("place", place).where(F.col("place") == k).collect()}
    weak: dict[str, list[str]] = {}
    for q, own in ranked.items():
        weak[q], rest = [], 0.0
        for w in reversed(own):
            rest += words[w]["rarity"] * words[w]["most"]
            if rest >= reached.get(q, 0.0) - 1e-6:
                break
            weak[q].append(w)
    article = ["query", "title", "mark"]
    strong = scored({q: [w for w in own if w not in weak[q]] for q, own in ranked.items()})
    same = F.col("a.query").eqNullSafe(F.col("b.query")) & F.col("a.title").eqNullSafe(F.col("b.title")) & (F.col("a.mark") == F.col("b.mark"))
    added = scored(weak).alias("a").join(strong.select(*article).distinct().alias("b"), same, "left_semi")
    scores = strong.unionByName(added).groupBy(*article).agg(F.round(F.sum("part"), 9).alias("score"))
    best = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_first("title"))
    return scores.select("query", F.row_number().over(best).alias("rank"), "title", "score").where(F.col("rank") <= k)
