"""Fingerprints: shared passages are cut alike, and documents are compared with the next in order."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pyarrow as pa

from triptych.llm import fingerprints


def prose(draw, n):
    return " ".join("".join(draw.choices("aeioulnrst", k=draw.randint(2, 9))) for _ in range(n))


def test_a_shared_passage_has_the_same_phrases_at_any_offset():
    draw = random.Random(1)
    passage = prose(draw, 200) + "=" * 40 + prose(draw, 100)
    texts = [(prose(draw, n) + " " * n + passage + prose(draw, n)).encode() for n in (0, 7, 50)]
    raw, offsets = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])
    alone = {level: set(names.tolist()) for level, names, _ in fingerprints.phrases(np.frombuffer(passage.encode(), np.uint8), np.array([0, len(passage)]))}
    for level, names, which in fingerprints.phrases(raw, offsets):
        for text in range(3):
            if level <= 4:  # a few phrases at the passage's ends differ
                assert len(alone[level] - set(names[which == text].tolist())) <= 8


def test_every_level_is_shorter_and_ends_in_one_phrase():
    draw = random.Random(2)
    texts = [b"a", b"ab", b"aba", b"a" * 1000, b"ab" * 500, prose(draw, 5000).encode()]
    raw, offsets = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])
    sizes = [[len(t)] for t in texts]
    for _, _, which in fingerprints.phrases(raw, offsets):
        for text, n in enumerate(np.bincount(which, minlength=len(texts))):
            sizes[text].append(n)
    for own in sizes:
        own = [n for n in own if n]
        assert own[-1] == 1 and all(b < a for a, b in zip(own[:-1], own[1:])) or own == [1, 1]


def test_likeness_is_the_shared_part():
    draw = random.Random(3)
    a, b = prose(draw, 2000), prose(draw, 2000)
    mixed = [a[:int(len(a) * part)] + b[int(len(b) * part):] for part in (0, 0.25, 0.5, 0.75, 1)]
    prints = fingerprints.fingerprints(pa.array([*mixed, None, ""]))
    like = fingerprints.likeness(prints[:5], np.tile(prints[4], (5, 1)))
    assert np.abs(like - [0, 0.25, 0.5, 0.75, 1]).max() < 0.15 and like[4] == 1
    assert not prints[5:].any()


def test_documents_are_compared_with_the_next(spark):
    draw = random.Random(4)
    texts = {i: prose(draw, draw.choice([1, 30, 400])) for i in range(0, 300, 3)} | {301: None, 302: "", 303: "é" * 9, 304: prose(draw, 60_000)}
    rows = [(i, t, "x") for i, t in texts.items()]
    draw.shuffle(rows)
    out = fingerprints.fingerprint_documents(spark.createDataFrame(rows, "doc_id long, text string, fingerprint string").repartition(5)).collect()
    found, order = {r.doc_id: r for r in out}, sorted(texts)
    assert len(out) == len(found) == len(texts)
    for i, after in zip(order, order[1:] + order[:1]):
        text, following = texts[i] or "", texts[after] or ""
        edited = text[:len(text) - len(text) // 4] + following[:len(text) // 4]
        assert (found[i].n_chars, found[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        own, other = (fingerprints.fingerprints(pa.array([t])) for t in (text, following))
        assert found[i].fingerprint == own.tobytes().hex() and found[i].near_next == fingerprints.likeness(own, other)[0]


def test_repeated_and_null_ids_and_an_empty_table(spark):
    schema = "doc_id long, text string"
    rows = [(None, "last"), (5, "same text here"), (5, "same text here"), (5, "other"), (1, None)]
    out = fingerprints.fingerprint_documents(spark.createDataFrame(rows, schema)).collect()
    assert sorted((str(r.doc_id), r.n_chars) for r in out) == sorted((str(i), len(t or "")) for i, t in rows)
    assert len({r.fingerprint for r in out if r.n_chars == 14}) == 1
    assert fingerprints.fingerprint_documents(spark.createDataFrame([], schema)).count() == 0
