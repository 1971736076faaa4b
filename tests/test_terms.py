"""Term mentions, postings, index and the three rankings on small hand-made corpora."""

from __future__ import annotations

import pytest

from triptych.operators import terms


def articles(spark, rows):
    return spark.createDataFrame(rows, "title string, text string")


VILLAGE = [  # made up for the tests
    ("bakery", "The bakery counts loaves in Ruby , Perl and Ruby again"),
    ("mill", "A mill wheel turns whether Perl runs or not"),
    ("harbour", "Boats report their catch to a Clojure service"),
    ("school", "Pupils compare Clojure with Perl at noon"),
    ("chapel", "Nobody writes programs here"),
    ("school", "Pupils compare Clojure with Perl at noon"),
]
SOME = ["Perl", "Ruby", "Clojure", "Haskell"]


def test_document_count_takes_rows_not_mentions(spark):
    df = articles(spark, VILLAGE)
    assert terms.term_document_count(df, "Ruby").first()["n_docs"] == 1
    assert terms.term_document_count(df, "Perl").first()["n_docs"] == 4


def test_ranking_per_term_lists_the_unmentioned_last(spark):
    got = [tuple(r) for r in terms.rank_terms(articles(spark, VILLAGE), SOME).collect()]
    assert got == [(1, "Perl", 4), (2, "Clojure", 3), (3, "Ruby", 1), (4, "Haskell", 0)]


def test_index_lists_every_row_by_title(spark):
    index = {r["term"]: [a["title"] for a in r["articles"]] for r in terms.inverted_index(articles(spark, VILLAGE), SOME).collect()}
    assert index == {"Perl": ["bakery", "mill", "school", "school"], "Clojure": ["harbour", "school", "school"], "Ruby": ["bakery"]}


def test_all_forms_of_the_index_rank_alike(spark):
    df = articles(spark, VILLAGE)
    forms = [terms.inverted_index(df, SOME), terms.term_index(df, SOME), terms.term_postings(df, SOME, payload=())]
    for form in forms:
        assert [tuple(r) for r in terms.rank_terms_from_index(form).collect()] == [(1, "Perl", 4), (2, "Clojure", 3), (3, "Ruby", 1)]


def test_single_pass_ranking_orders_ties_by_name(spark):
    df = articles(spark, VILLAGE[:3] + [("inn", "Haskell and Ruby")])
    got = [tuple(r) for r in terms.rank_terms_single_pass(df, SOME).collect()]
    assert got == [(1, "Perl", 2), (2, "Ruby", 2), (3, "Clojure", 1), (4, "Haskell", 1)]


@pytest.mark.parametrize("text,hit", [
    ("Java Java", True), ("Java,", False), ("java", False), ("JavaScript", False),
    ("Java\nrocks", False), ("Java\tScala", False), ("  Java  ", True), ("", False), (None, False),
])
def test_mention_rule(spark, text, hit):
    df = articles(spark, [("t", text)])
    assert terms.filter_mentions(df, "Java").count() == (1 if hit else 0)


def test_symbols_match_literally(spark):
    df = articles(spark, [("t", "C++ and C# and Objective-C")])
    profile = terms.article_term_profile(df).collect()
    assert profile[0]["terms"] == ["C#", "C++", "Objective-C"]


def test_methods_agree_without_zeros(spark):
    df = articles(spark, VILLAGE + VILLAGE[:2])
    per_term = {r["term"]: r["n_docs"] for r in terms.rank_terms(df).collect() if r["n_docs"] > 0}
    single = {r["term"]: r["n_docs"] for r in terms.rank_terms_single_pass(df).collect()}
    index = {r["term"]: r["n_docs"] for r in terms.rank_terms_from_index(terms.inverted_index(df)).collect()}
    assert per_term == single == index


def test_repeated_and_empty_vocabulary_terms_are_rejected(spark):
    df = articles(spark, VILLAGE)
    with pytest.raises(ValueError):
        terms.rank_terms(df, ["Java", "Java"])
    with pytest.raises(ValueError):
        terms.rank_terms(df, ["Java", ""])


def test_deduplicated_ranking_counts_copies_once(spark):
    df = articles(spark, [("a", "Java"), ("a", "Java"), ("a", "Java Scala"), (None, "Java"), (None, "Java")])
    got = {r["term"]: r["n_docs"] for r in terms.rank_terms_deduplicated(df).collect()}
    assert got["Java"] == 3 and got["Scala"] == 1 and got["Perl"] == 0


def test_cooccurrence_pairs_in_vocabulary_order(spark):
    df = articles(spark, [("a", "Scala Java"), ("b", "Java Scala Perl"), ("c", "Java")])
    got = {(r["term_a"], r["term_b"]): r["n_docs"] for r in terms.term_cooccurrence(df).collect()}
    assert got == {("Java", "Scala"): 2, ("Java", "Perl"): 1, ("Perl", "Scala"): 1}


def test_duplicate_articles_treat_nulls_as_equal(spark):
    df = articles(spark, [(None, "x"), (None, "x"), ("a", "x"), ("a", "y")])
    got = {(r["title"], r["text"]): r["copies"] for r in terms.duplicate_articles(df).collect()}
    assert got == {(None, "x"): 2}


def test_ranking_scans_the_corpus_once_and_uses_no_python(spark):
    df = articles(spark, VILLAGE)
    plan = terms.rank_terms(df)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("Scan ExistingRDD") + plan.count("LocalTableScan") <= 2


def test_term_index_versions_and_lookup(spark):
    from triptych.plans.jobs import term_index_lookup, write_term_index
    from triptych.sources.storage import fresh_path, read_current
    root = fresh_path(spark, "term-index")
    write_term_index(articles(spark, [("a", "Java"), ("a", "Java"), ("b", "Perl Java")]), root)
    write_term_index(articles(spark, [("c", "Java")]), root)   # a rerun replaces the index
    assert sorted(tuple(r) for r in read_current(spark, root).select("term", "title", "copies").collect()) == [
        ("Java", "c", 1)]
    df = term_index_lookup(spark, root, "Java")
    assert [tuple(r) for r in df.collect()] == [("Java", "c", 1)]
    assert "PartitionFilters: [isnotnull(term" in df._jdf.queryExecution().executedPlan().toString()
