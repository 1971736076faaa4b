"""Dump-line and posting-line parsing, including the malformed kinds seen in exports."""

from __future__ import annotations

from triptych.sources import postings, wiki


def lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "line string")


def test_article_lines(spark):
    good = "<page> <title>Tïtle &amp; co</title><text>Java  is </title><text> here</text>  </page>"
    df = lines(spark, [
        good,
        "",  # empty
        "<page> <title>short</title><text>too short",  # fewer than 16 characters after the marker
        "<p><title>x</title><text>marker too early and long enough here</text></page>",
        "no marker at all, just a header line of some length",
    ])
    got = [tuple(r) for r in wiki.ingest_articles(df).collect()]
    assert got == [("Tïtle &amp; co", "Java  is </title><text> here")]
    assert wiki.article_line_errors(df).count() == 4


def test_empty_title_and_text_are_well_formed(spark):
    df = lines(spark, ["<page> <title></title><text></text>  </page>"])
    assert [tuple(r) for r in wiki.ingest_articles(df).collect()] == [("", "")]


def test_posting_lines(spark):
    df = lines(spark, [
        "1,10,,,5,Java",
        "2,11,,10,7",
        "2,12,,10,3,",
        "1, 13,,,-1,\"Ruby\"",
        "1,14,,,2,Scala\r",
        "1,15,,,2,PHP,2017-03-04T10:11:12",
        "1,16,,,1,\r,extra",
        # malformed: header, empty, too few fields, non-numeric id or score, bad optional field
        "PostTypeId,Id,AcceptedAnswerId,ParentId,Score,Tag",
        "",
        "1,17",
        "1,x4,,,3,Java",
        "2,18,,10,N/A,",
        "2,19,,1.5,3,",
        "1,99999999999999999999,,,1,Java",
    ])
    got = {r["id"]: tuple(r) for r in postings.ingest_postings(df).collect()}
    assert got[10] == (1, 10, None, None, 5, "Java")
    assert got[11] == (2, 11, None, 10, 7, None)
    assert got[12] == (2, 12, None, 10, 3, None)
    assert got[13] == (1, 13, None, None, -1, '"Ruby"')
    assert got[14][5] == "Scala"
    assert got[15][5] == "PHP"
    assert got[16][5] == "\r"
    assert sorted(got) == [10, 11, 12, 13, 14, 15, 16]
    assert postings.posting_line_errors(df).count() == 7


def test_text_scan_keeps_carriage_returns(spark, tmp_path):
    path = f"file://{tmp_path}/lines"
    wiki.write_lines(lines(spark, ["a,b\r", "c\rd", ""]), path)
    got = sorted(r["line"] for r in wiki.scan_lines(spark, path).collect())
    assert got == ["", "a,b\r", "c\rd"]


def test_set_aside_writes_and_counts(spark, tmp_path):
    from triptych.sources.storage import set_aside
    out = f"file://{tmp_path}/run"
    df = lines(spark, ["x", "y"])
    assert set_aside(df, out) == 2
    assert spark.read.parquet(f"{out}/malformed_lines").count() == 2
