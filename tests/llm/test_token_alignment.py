"""Aligned tokens against a plain walk over both token lists of each text."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict
from itertools import accumulate

import pytest

from triptych.llm import token_alignment
from triptych.llm.token_alignment import BYTE_LEVEL, PIECES, ByteLevel, Pieces

TEXTS = ["The cat sat on the mat.", "the cat, the cat", None, "", " ", "  two  spaces\t\n tab ", "Zażółć gęślą jaźń 漢字 🙂", "a▁b", "<s>[INST]</s><|endoftext|><unk><0x41>",
         "The cat sat on the mat.", "========================== 1234567890123", "word " * 3000 + "end", "ñ é", "\r\n\x00"]


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (BYTE_LEVEL, PIECES)]


def walked(paths):
    """Groups and links of each text, and how many texts link each pair."""
    sides = [kind(open(path, "rb").read()) for kind, path in zip((ByteLevel, Pieces), paths)]
    rows, counts = [], Counter()
    for text in TEXTS:
        ids = [side.encode(text) if text else [] for side in sides]
        if text and any(b"".join(side.bytes[i] for i in own) != (" " + text).encode() for side, own in zip(sides, ids)):
            ids = [[], []]
        ends = [list(accumulate(len(side.bytes[i]) for i in own)) for side, own in zip(sides, ids)]
        groups, done = [], [0, 0]
        for cut in sorted(set(ends[0]) & set(ends[1])):
            upto = [own.index(cut) + 1 for own in ends]
            groups.append([own[a:b] for own, a, b in zip(ids, done, upto)])
            done = upto
        links = [(a, b) for group in groups for a in group[0] for b in group[1]]
        counts.update(set(links))
        rows.append((ids, groups, links))
    return rows, counts


@pytest.mark.parametrize("frequent", [1 << 21, 40])
def test_alignment_equals_a_plain_walk(spark, paths, monkeypatch, frequent):
    monkeypatch.setattr(token_alignment, "FREQUENT_PAIRS", frequent)
    rows, counts = walked(paths)
    best = defaultdict(int)
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    want = {}
    for i, (ids, groups, links) in enumerate(rows):
        written = ";".join("|".join(",".join(map(str, own)) for own in group) for group in groups)
        want[i] = (len(ids[0]), len(ids[1]), len(groups), len(links), sum(counts[p] == best[p[0]] for p in links), sum(counts[p] for p in links), hashlib.sha256(written.encode()).hexdigest() if written else "")
    documents = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)], "doc_id long, text string, n_a int").repartition(3)
    assert {r[0]: tuple(r[1:]) for r in token_alignment.align_tokens(documents, *paths).collect()} == want
    assert want[7][0] == 0 and want[6][0] > 0  # a piece reads U+2581 as a space, so that text has no tokens


def test_byte_level_tokens_equal_those_of_the_vocabulary_file(paths, monkeypatch):
    fast, slow = (ByteLevel(open(paths[0], "rb").read()) for _ in range(2))
    quick = [fast.encode(t) for t in TEXTS if t]
    monkeypatch.setattr(token_alignment, "LONG", 0)
    assert quick == [slow.encode(t) for t in TEXTS if t]


def test_empty_table(spark, paths):
    assert token_alignment.align_tokens(spark.createDataFrame([], "doc_id long, text string"), *paths).count() == 0
