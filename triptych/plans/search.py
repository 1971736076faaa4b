"""Table-level queries on the words of ``wiki_articles``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from triptych.operators import search
from triptych.sources.storage import fresh_path, read_table

QUERIES = ("Haskell", "Java Scala", "the history of Python", "C# C++ Objective-C")


def frequent_tokens_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens that make up at least 0.05% of all articles' text."""
    return search.frequent_tokens_approx(read_table(spark, tables_dir, "wiki_articles"))


def article_search(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Index the articles in ``<out_dir>/search-index`` and find the ten best for each of four queries."""
    path = f"{out_dir or fresh_path(spark, 'article_search')}/search-index"
    search.write_search_index(read_table(spark, tables_dir, "wiki_articles").select("title", "text"), path)
    return search.search_articles(spark, path, QUERIES)


ARTICLE_SEARCH_SQL = f"""
WITH queries AS (SELECT unnest([{', '.join(f"'{q}'" for q in QUERIES)}]) AS query),
articles AS (SELECT row_number() OVER () AS article, title, list_filter(string_split(text, ' '), lambda w: w <> '') AS words
             FROM (SELECT DISTINCT title, text FROM wiki_articles WHERE text IS NOT NULL)),
corpus AS (SELECT count(*) AS n, avg(len(words)) AS length FROM articles),
counts AS (SELECT article, title, len(words) AS length, word, count(*) AS f FROM articles, unnest(words) AS u(word) GROUP BY ALL),
wanted AS (SELECT DISTINCT query, word FROM queries, unnest(string_split(query, ' ')) AS u(word)),
rarity AS (SELECT word, ln(1 + ((SELECT n FROM corpus) - count(*) + 0.5) / (count(*) + 0.5)) AS rarity FROM counts GROUP BY word),
scores AS (SELECT query, article, title, round(sum(rarity * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * length / (SELECT length FROM corpus)))), 9) AS score
           FROM counts JOIN wanted USING (word) JOIN rarity USING (word) GROUP BY ALL)
SELECT query, CAST(row_number() OVER (PARTITION BY query ORDER BY score DESC, title NULLS FIRST) AS INTEGER) AS rank, title, score
FROM scores QUALIFY rank <= 10
"""
