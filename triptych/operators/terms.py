"""Term ranking over articles: mentions, postings, inverted index and rankings.

Every operator takes a DataFrame with ``title`` and ``text`` columns. Texts are split
once per article; all per-term work then runs on the (at most vocabulary-sized) list
of terms an article mentions, so one scan serves all terms and aggregations combine
partially before their shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triptych.functions.constants import constant_table
from triptych.functions.text import mentioned_terms, mentions, term_mask
from triptych.functions.vocabulary import checked_vocabulary, vocabulary_array


def _vocabulary_table(articles: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    """The vocabulary as a (position, term) table; it has one row per term."""
    return constant_table(articles.sparkSession, enumerate(vocabulary), [("position", "int"), ("term", "string")])


def _ranked(counts: DataFrame, *order) -> DataFrame:
    """Number rows from 1 in the given order. Counts hold one row per term, so the
    unpartitioned window sees at most the vocabulary."""
    w = Window.orderBy(*order)
    return counts.select(F.row_number().over(w).cast("int").alias("rank"), "term", "n_docs").orderBy("rank")


def filter_mentions(articles: DataFrame, term: str = "Java") -> DataFrame:
    """Article rows whose text mentions ``term`` as a whole token."""
    checked_vocabulary([term])
    return articles.where(mentions(F.col("text"), term)).select("title", "text")


def term_document_count(articles: DataFrame, term: str = "Java") -> DataFrame:
    """One row: the term and the number of article rows that mention it."""
    checked_vocabulary([term])
    return articles.agg(
        F.lit(term).alias("term"),
        F.count_if(F.coalesce(mentions(F.col("text"), term), F.lit(False))).alias("n_docs"),
    )


def article_terms(articles: DataFrame, vocabulary: Sequence[str] | None = None) -> DataFrame:
    """Add ``terms``: the distinct vocabulary terms each article mentions, in vocabulary order."""
    vocab = checked_vocabulary(vocabulary)
    return articles.withColumn("terms", mentioned_terms(F.col("text"), vocab))


def _split_once(articles: DataFrame, vocabulary: Sequence[str] | None, least: int, *columns: str) -> DataFrame:
    """``columns`` and ``terms`` of the articles that mention at least ``least`` terms.

    The array passes through a generator, below which Spark cannot push the condition
    on its size, so each text is split once.
    """
    return (article_terms(articles, vocabulary).select(*columns, F.explode_outer(F.array("terms")).alias("terms"))
            .where(F.size("terms") >= least))


def term_postings(articles: DataFrame, vocabulary: Sequence[str] | None = None,
                  payload: Sequence[str] = ("title", "text")) -> DataFrame:
    """One (term, article) row per article row and term it mentions.

    Equal to the bag union of one filtered branch per term, built in a single scan.
    """
    # explode would add a filter on the terms, and with it a second split of every text
    return (article_terms(articles, vocabulary)
            .select(F.explode_outer("terms").alias("term"), *payload).where(F.col("term").isNotNull()))


def article_term_profile(articles: DataFrame, vocabulary: Sequence[str] | None = None) -> DataFrame:
    """Each article row mentioning at least one term, with the terms in vocabulary order."""
    return _split_once(articles, vocabulary, 1, "title")


def inverted_index(articles: DataFrame, vocabulary: Sequence[str] | None = None) -> DataFrame:
    """Term -> every mentioning article row as (title, text), sorted by title then text.

    This nests whole articles into one row per term, which is what the index is, but
    a common term's row grows with the corpus; :func:`term_index` is the flat form to
    store and query at scale.
    """
    postings = term_postings(articles, vocabulary)
    return (postings.groupBy("term")
            .agg(F.sort_array(F.collect_list(F.struct("title", "text"))).alias("articles"))
            .select("term", F.size("articles").cast("long").alias("n_articles"), "articles"))


def term_counts(articles: DataFrame, vocabulary: Sequence[str] | None = None) -> DataFrame:
    """(term, n_docs) for mentioned terms, counted in one scan with partial aggregation."""
    return (term_postings(articles, vocabulary, payload=())
            .groupBy("term").agg(F.count("*").alias("n_docs")))


def rank_counts(counts: DataFrame, vocabulary: Sequence[str] | None = None) -> DataFrame:
    """Rank every vocabulary term by its (term, n_docs) count, zeros kept, ties in vocabulary order.

    ``counts`` has at most one row per term, so it is broadcast to the vocabulary.
    """
    vocab = checked_vocabulary(vocabulary)
    table = _vocabulary_table(counts, vocab)
    joined = (table.join(F.broadcast(counts), "term", "left")
              .select("position", "term", F.coalesce("n_docs", F.lit(0)).cast("long").alias("n_docs")))
    return _ranked(joined, F.desc("n_docs"), "position")


def rank_mentioned(counts: DataFrame) -> DataFrame:
    """Rank the terms present in (term, n_docs) counts; ties by term."""
    return _ranked(counts, F.desc("n_docs"), "term")


def rank_terms(articles: DataFrame, vocabulary: Sequence[str] | None = None) -> DataFrame:
    """All terms ranked by mentioning article rows, zero counts kept, ties in vocabulary order."""
    vocab = checked_vocabulary(vocabulary)
    return rank_counts(term_counts(articles, vocab), vocab)


def rank_terms_single_pass(articles: DataFrame, vocabulary: Sequence[str] | None = None) -> DataFrame:
    """Mentioned terms ranked by article rows, counted in one pass; ties by term."""
    return rank_mentioned(term_counts(articles, vocabulary))


def rank_terms_from_index(index: DataFrame) -> DataFrame:
    """Rank terms by the size of their index entries; ties by term.

    Accepts the nested index of :func:`inverted_index` (``articles`` array), the stored
    index of :func:`term_index` (``copies`` per title) or the flat postings of
    :func:`term_postings` (one row per mention).
    """
    if "articles" in index.columns:
        counts = index.select("term", F.size("articles").cast("long").alias("n_docs"))
    else:
        rows = F.sum("copies") if "copies" in index.columns else F.count("*")
        counts = index.groupBy("term").agg(rows.alias("n_docs"))
    return _ranked(counts, F.desc("n_docs"), "term")


def rank_terms_deduplicated(articles: DataFrame, vocabulary: Sequence[str] | None = None) -> DataFrame:
    """All terms ranked by distinct (title, text) articles, zero counts kept.

    Only articles that mention a term are shuffled for de-duplication.
    """
    vocab = checked_vocabulary(vocabulary)
    distinct = (_split_once(articles, vocab, 1, "title", "text")
                .groupBy("title", "text").agg(F.first("terms").alias("terms")))
    counts = distinct.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n_docs"))
    return rank_counts(counts, vocab)


def term_cooccurrence(articles: DataFrame, vocabulary: Sequence[str] | None = None) -> DataFrame:
    """(term_a, term_b, n_docs) for term pairs mentioned together, term_a first in vocabulary order.

    Each article is reduced to a bit mask of its terms and the masks are counted; pairs
    are expanded only on that aggregate, whose size is bounded by the vocabulary, never
    per article.
    """
    vocab = checked_vocabulary(vocabulary)
    masks = (_split_once(articles, vocab, 2)
             .select(term_mask(F.col("terms"), vocab).alias("mask"))
             .groupBy("mask").agg(F.count("*").alias("n")))
    pairs = ", ".join(
        f"named_struct('ia', {a}, 'ib', {b}, 'bits', {(1 << a) | (1 << b)}L)"
        for a in range(len(vocab)) for b in range(a + 1, len(vocab)))
    present = F.expr(f"filter(array({pairs}), p -> (mask & p.bits) = p.bits)")
    names = vocabulary_array(vocab)
    return (masks.select(F.explode(present).alias("p"), "n")
            .groupBy("p.ia", "p.ib").agg(F.sum("n").alias("n_docs"))
            .orderBy("ia", "ib")
            .select(F.element_at(names, F.col("ia") + 1).alias("term_a"),
                    F.element_at(names, F.col("ib") + 1).alias("term_b"), "n_docs"))


def duplicate_articles(articles: DataFrame) -> DataFrame:
    """Distinct (title, text) pairs that occur in two or more rows, with their copy count.

    A first pass counts a 64-bit hash of each article, which shuffles 16 bytes per row
    instead of the text. Only rows whose hash occurs more than once (the copies plus
    any hash collisions) are then grouped exactly by (title, text), so the result is
    exact while the full texts of unique articles never cross the network. The
    candidate hashes join back as a broadcast only when adaptive execution sees that
    they are small.
    """
    keyed = articles.select("title", "text", F.xxhash64("title", "text").alias("h"))
    candidates = keyed.groupBy("h").agg(F.count("*").alias("n")).where(F.col("n") >= 2).select("h")
    return (keyed.join(candidates, "h", "left_semi")
            .groupBy("title", "text").agg(F.count("*").alias("copies"))
            .where(F.col("copies") >= 2))


def term_index(articles: DataFrame, vocabulary: Sequence[str] | None = None) -> DataFrame:
    """Flat index (term, title, copies): article rows with that title mentioning the term."""
    return (term_postings(articles, vocabulary, payload=("title",))
            .groupBy("term", "title").agg(F.count("*").alias("copies")))
