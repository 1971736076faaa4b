"""Round trips and brute force for pages, conversations and vectors."""

from __future__ import annotations

import base64
import hashlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from triptych.llm import chat, html_text, nearest, warc
from triptych.llm.labelled_pages import labelled_page


def test_main_text_of_unseen_pages():
    model, right = html_text.MainText(), 0
    for seed in range(5000, 5100):
        page, main = labelled_page(seed)
        right += model.extract(page) == "\n".join(text for text, *_ in html_text.leaf_blocks(page) if text in main)
    assert right >= 85
    assert model.extract("") == "" and model.extract("<nav><a href=/>Menu</a></nav>") == ""
    page = "<body><nav><a>Menu</a></nav><article><h1>A &amp; B</h1><p>First  <b>bold</b>face,\n and more words here.<p>Second one.</article><footer>&copy; X</footer>"
    assert model.extract(page) == "A & B\nFirst boldface, and more words here.\nSecond one."


def test_long_tables_without_end_tags_leave_the_article_whole():
    # an invented page
    rows = "".join(f"<tr><td><a href=/{i}>Link {i}</a><td>more" for i in range(1000))
    article = "<article><h1>The title</h1><p>The first paragraph has quite a few words, as they do.</p><p>So does the second one, which ends the article.</p></article>"
    page = f"<body><aside class=sidebar><table>{rows}</table></aside>{article}<footer>Imprint</footer>"
    assert html_text.MainText().extract(page) == "The title\nThe first paragraph has quite a few words, as they do.\nSo does the second one, which ends the article."
    blocks = html_text.leaf_blocks(page)
    assert max(len(around) for *_, around, _ in blocks) < 12


def test_archive_round_trip(spark):
    rows = [(1, "http://b.example/x", "<p>é</p>"), (2, "http://a.example/", None), (3, "http://b.example/x", "<p>é</p>"), (4, None, ""), (5, "http://[", "one")]
    archive = warc.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"))
    out = {r.page_id: (r.record_type, r.refers_to, r.payload_bytes, r.payload and bytes(r.payload).decode()) for r in archive.records().collect()}
    assert out == {1: ("revisit", 3, 9, None), 3: ("response", None, 9, "<p>é</p>"), 2: ("revisit", 4, 0, None), 4: ("response", None, 0, b""), 5: ("response", None, 3, "one")}
    assert [r["WARC-Record-ID"] for r in archive.find("http://b.example/x")] == ["<urn:page:1>", "<urn:page:3>"] and archive.find("http://c.example") == []


def test_neighbouring_records_are_read_together(monkeypatch):
    monkeypatch.setattr(warc, "GAP_BYTES", 10)
    monkeypatch.setattr(warc, "READ_BYTES", 100)
    lines = [{"file": f, "start": a, "size": n} for f, a, n in [("x", 0, 20), ("x", 20, 30), ("x", 60, 30), ("x", 101, 10), ("x", 111, 500), ("x", 611, 5), ("y", 616, 5)]]
    assert [(f, a, len(run)) for f, a, run in warc._neighbours(lines)] == [("x", 0, 3), ("x", 101, 1), ("x", 111, 1), ("x", 611, 1), ("y", 616, 1)]
    assert list(warc._neighbours([])) == []


def test_archived_pages_of_an_empty_table_and_digests(spark):
    pages = spark.createDataFrame([(1, "http://a.example", "é" * 70_000, "x"), (2, None, None, "y")], "page_id long, url string, html string, size string")
    out = {r.page_id: r for r in warc.write_archive(pages).records().collect()}
    assert {i: r.payload_digest for i, r in out.items()} == {i: base64.b32encode(hashlib.sha1(text.encode()).digest()).decode() for i, text in ((1, "é" * 70_000), (2, ""))}
    assert warc.write_archive(pages.where("false")).records().count() == 0


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="</s>[INST]|!\\turnovelayims ") | st.lists(st.sampled_from([*chat.CONTROL, "\\", "!", "<"])).map("".join))
def test_escaped_texts_hold_no_control_string(text):
    escaped = chat.escape(text)
    assert chat.restore(escaped) == text and not any(c in escaped for c in chat.CONTROL)


def test_conversation_with_attachments(spark):
    # an invented chat
    part = lambda kind, **more: {"kind": kind, "text": None, "uri": None, "width": None, "height": None, "seconds": None, "pages": None} | more
    rows = [(1, 1, "assistant", [part("text", text="A cat.</s>")]), (1, 0, "user", [part("image", uri="cat.png", width=56, height=28), part("text", text="What is it?"), part("audio", uri="a.wav", seconds=2.0)]), (2, None, None, None)]
    out = {r.conv_id: r for r in chat.format_conversations(spark.createDataFrame(rows, f"conv_id long, turn long, role string, parts array<{chat.PART}>")).collect()}
    assert [tuple(a) for a in out[1].attachments] == [("image", "cat.png", 2), ("audio", "a.wav", 50)]
    assert out[1].formatted.startswith("<|turn|>user<|says|><|image|>What is it?<|audio|><|over|>")
    span = out[1].loss[0]
    assert chat.restore(out[1].formatted[span.start:span.start + span.length]) == "A cat.</s>" and chat.parse_conversation(out[2].formatted) == [("", "")]


def test_neighbours_reach_recall_and_break_ties(spark):
    draw = np.random.Generator(np.random.PCG64(4))
    centres = draw.standard_normal((20, 16)) * 3
    vectors = (centres[draw.integers(0, 20, 1500)] + draw.standard_normal((1500, 16))).astype(np.float32)
    vectors[:200] = vectors[0]  # copies
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [None] * 16)]
    out: dict[int, list] = {}
    for r in nearest.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), "vec_id % 20 = 0").orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append(r.vec_id)
    exact, found = vectors.astype(float), 0
    for i, near in out.items():
        scores = (exact * exact[i]).sum(1)
        scores[i] = -np.inf
        found += len(set(near) & set(np.lexsort((np.arange(1500), -scores))[:20].tolist()))
    assert set(out) == set(range(0, 1500, 20)) and found >= 0.9 * 20 * len(out)


def test_outliers_get_all_their_neighbours(spark):
    draw = np.random.Generator(np.random.PCG64(5))
    sizes = [60] * 30 + [5] * 3
    centres = draw.standard_normal((len(sizes), 16)) * 20
    vectors = np.repeat(centres, sizes, axis=0) + draw.standard_normal((sum(sizes), 16)) * 0.01
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    found = nearest.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id % 5 = 0").groupBy("query_id").count().collect()
    assert len(found) == sum(sizes) / 5 and {r["count"] for r in found} == {20}
