"""Document operators against brute force, on small tables with odd rows."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from triptych.llm import attention, decontamination, language_model, mixing, near_duplicates, quality, surrogates
from triptych.llm.decontamination import find_benchmark_passages
from triptych.llm.phrase_index import PhraseIndex


def words(draw, n):
    return [draw.choice("ka lo mi ren tus vo pa sil dor na ge".split()) + draw.choice(["", "st", "na", "x"]) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Invented texts: null, empty, short and long ones, exact copies, and a chain of near copies in a large group."""
    draw, rows = random.Random(5), [None, "", "  \t", "one two", "ONE two", "one two three"]
    base = words(draw, 120)
    for i in range(60):
        copy = list(base)
        for _ in range(i % 9):
            copy[draw.randrange(len(copy))] = f"changed{i}"
        rows.append(" ".join(copy))
    rows += [" ".join(words(draw, draw.choice([3, 40, 300]))) for _ in range(40)] + ["same line of five words"] * 30
    return list(enumerate(rows))


def test_near_duplicates_equal_brute_force(spark, texts):
    # a crowd that quotes one passage; only the last word tells every third text from the one before
    draw, passage = random.Random(6), words(random.Random(7), 60)
    crowd = [words(draw, 40) for _ in range(40)]
    quoting = [" ".join(own + passage + [end]) for i, own in enumerate(crowd) for end in ("a", "b")[:1 + (i % 3 == 0)]]
    texts = texts + list(enumerate(quoting, len(texts)))
    out = {r.doc_id: r for r in near_duplicates.near_duplicates(spark.createDataFrame([(*t, "x") for t in texts], "doc_id long, text string, component_id string")).collect()}
    sets = {}
    for i, text in texts:
        w = re.sub("[A-Z]", lambda m: m[0].lower(), text or "").split()
        sets[i] = {tuple(w[j:j + 5]) for j in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in out.items()} == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_union_of_sketches_holds_the_smallest_hashes_of_the_union():
    draw = random.Random(8)
    both = [words(draw, 64) for _ in range(50)]
    texts = [" ".join(w[:n]) for w in both for n in (52, 64)]
    batch = pa.record_batch([pa.array(range(100)), pa.array(texts)], names=["doc_id", "text"])
    sketches = next(near_duplicates._sketches(iter([batch])))["sketch"].to_pylist()
    sets = next(near_duplicates._sets(iter([batch])))["shingles"].to_pylist()
    for a in range(0, 100, 2):
        smallest = [sorted({*x[a], *x[a + 1]})[:near_duplicates.SKETCH] for x in (sketches, sets)]
        assert smallest[0] == smallest[1]


def test_sketches_of_similar_texts_share_as_many_values_as_lists_rely_on(spark):
    draw = np.random.Generator(np.random.PCG64(3))
    least = {r.n: r.least for r in spark.range(1, 400).withColumnRenamed("id", "n").selectExpr("n", f"{near_duplicates._SHARED_VALUES} AS least").collect()}
    for n in range(1, 300):
        for more in {0, n // 6, n // 3}:
            # the larger set holds the smaller one, or each lacks a part of the other; the similarity is 0.75 or just above
            union = draw.integers(0, 1 << 62, n + more)
            spare = (n + more) // 4 - more
            a, b = (np.sort(x)[:near_duplicates.SKETCH] for x in (union[:n], union[spare:]))
            assert len(np.intersect1d(a, b)) >= max(least[n], least[n + more - spare])


def test_pipeline_keeps_rows_with_null_and_repeated_ids(spark):
    draw = random.Random(9)
    a, b, c, d, e = (" ".join(words(draw, 80)) for _ in range(5))
    rows = [(None, a), (None, b), (7, c), (7, d), (7, c), (9, e), (3, e + " end"), (None, e)]
    docs = spark.createDataFrame([(i, text, "en", "s", len(text)) for i, text in rows], "doc_id long, text string, lang string, source string, n_chars long")
    want = Counter([(None, a), (None, b), (7, c), (7, d), (3, e + " end")])
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == want
    # the mix is larger than its only source, so it takes every row
    assert Counter((r.doc_id, r.text) for r in corpus_pipeline.mix_to_weights(spark, kept, "").collect()) == want


def test_phrase_index_finds_every_occurrence():
    draw = np.random.Generator(np.random.PCG64(1))
    text = draw.integers(0, 4, 400)
    phrases = np.array([[0, 1, 2], [3, 3, 3], [0, 0, 1], [2, 1, 3]])
    found = PhraseIndex(text, 3).occurrences(phrases, (phrases > 0).sum(1))
    want = {(p, i) for p, row in enumerate(phrases) for i in range(len(text)) if (k := row[row > 0].tolist()) == text[i:i + len(k)].tolist()}
    assert set(zip(*(x.tolist() for x in found), strict=True)) == want


def test_windows_of_items_are_their_runs_of_words():
    items = [("a", " ".join(f"w{i % 7}" for i in range(23))), ("b", ""), ("c", "w1 w2 other"), ("d", "w1, W2 - other!"), ("e", " ".join(f"v{i}" for i in range(10)))]
    windows = decontamination.Windows(items)
    expected: dict[tuple, set] = {}
    for item, text in items:
        words = re.findall(r"[0-9a-z]+", text.lower())
        for start in range(max(1, len(words) - 9) if words else 0):
            expected.setdefault(tuple(words[start:start + 10]), set()).add(item)
    assert len(windows.phrases) == len(expected)
    found = sorted((int(n), sorted(set(windows.items[a:z]))) for n, a, z in zip(windows.lengths, windows.first_item[:-1], windows.first_item[1:], strict=True))
    assert found == sorted((len(words), sorted(ids)) for words, ids in expected.items())
    assert len(decontamination.Windows([]).phrases) == 0


def test_benchmark_passages_are_found_and_cut(spark):
    item = "the first item has more than ten words in its long text"
    docs = [(1, f"Before. {item.upper()}! After."), (2, "nothing here"), (3, None), (4, "short one"), (5, "")]
    bench = spark.createDataFrame([(1, item), (2, "short one"), (3, None), (4, item)], "item_id long, text string")
    out = {r.doc_id: r for r in find_benchmark_passages(spark.createDataFrame(docs, "doc_id long, text string"), bench, clean=True).collect()}
    assert {i: (r.n_words, r.n_hit, r.items) for i, r in out.items()} == {1: (14, 12, ["1", "4"]), 2: (2, 0, []), 3: (0, 0, []), 4: (2, 2, ["2"]), 5: (0, 0, [])}
    assert out[1].cleaned == "Before. ! After." and out[2].cleaned is None and out[4].cleaned == ""


def test_benchmark_in_parts_gives_the_same_result(spark, monkeypatch):
    text = [f"w{i}" for i in range(60)]
    # items that overlap each other, and one that only a cut before it would make
    items = [(i, " ".join(text[3 * i:3 * i + 15])) for i in range(12)] + [(20, " ".join(text[:3] + text[48:55]))]
    docs = spark.createDataFrame([(1, " ".join(text)), (2, " ".join(text[20:40])), (3, None), (4, "w1 w2")], "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    find = lambda: {r.doc_id: r for r in find_benchmark_passages(docs, bench, clean=True).collect()}
    whole = find()
    monkeypatch.setattr(decontamination, "PASS_BYTES", 300)
    assert find() == whole and whole[1].n_hit == 48 and whole[1].items == sorted(str(i) for i in range(12))


def test_surrogates_keep_type_format_and_identity(spark):
    # invented people and numbers
    docs = [(1, "Mr John Smith met Ms Anna Smith; mail a.b@c.example or +1 (555) 555-0100."), (2, "Card 1234-5678-9012-3456, mail A.B@C.EXAMPLE, host 10.0.0.1"), (3, None), (4, ""), (5, "Version 2.0, page 12")]
    out = {r.doc_id: r for r in surrogates.replace_personal_data(spark.createDataFrame(docs, "doc_id long, text string"), "key").collect()}
    found = re.fullmatch(r"Mr (\w+) (\w+) met Ms (\w+) (\w+); mail (\S+@\S+) or \+\d \(\d{3}\) \d{3}-\d{4}\.", out[1].text)
    assert found[2] == found[4] != "Smith" and found[1].endswith(tuple(surrogates.ENDINGS["man", "latin"])) and found[3].endswith(tuple(surrogates.ENDINGS["woman", "latin"]))
    second = re.fullmatch(r"Card \d{4}-\d{4}-\d{4}-\d{4}, mail (\S+), host (\d+\.){3}\d+", out[2].text)
    assert second[1] == found[5].upper() and "1234-5678" not in out[2].text
    assert [(out[i].text, out[i].n_replaced) for i in (3, 4, 5)] == [(None, 0), ("", 0), ("Version 2.0, page 12", 0)]


def test_surrogates_of_all_phone_formats_and_long_secrets(spark):
    # invented numbers and secrets
    phones = ["(555) 123-4567", "555-123-4567", "555.123.4567", "+1 555 123 4567", "+49 30 1234567", "+49 (0)30 1234567", "030 1234567", "0171/1234567"]
    others = ["on 01-02-2020 12:30", "pages 100-200", "ISBN 978-0-306-40615-7", "in 2019 and 2020"]
    secret = "0123456789abcdef" * 20
    docs = [*enumerate([f"Call {phone}, please" for phone in phones] + others), (100, f"key {secret} end"), (101, "Card 0123 4567 8901 2345.")]
    out = {r.doc_id: r for r in surrogates.replace_personal_data(spark.createDataFrame(docs, "doc_id long, text string"), "key").collect()}
    for i, phone in enumerate(phones):
        assert out[i].n_replaced == 1 and phone not in out[i].text and re.sub("[0-9]", "0", out[i].text) == re.sub("[0-9]", "0", docs[i][1])
    assert len({re.sub("[^0-9]", "", out[i].text)[-10:] for i in range(4)}) == 1
    assert [out[i].text for i in range(len(phones), len(phones) + len(others))] == others
    assert re.fullmatch("key [0-9a-f]{320} end", out[100].text) and secret not in out[100].text
    assert re.fullmatch(r"Card (\d{4} ){3}\d{4}\.", out[101].text) and out[101].n_replaced == 1


def test_later_mentions_of_a_name_get_its_surrogate(spark):
    # invented people
    docs = [(1, "Mr John Smith came. John Smith said that Smith's wife Anna knew John. Ms Eva Berg and Smithers left; Eva Berg smiled."), (2, "John Smith has no title here.")]
    out = {r.doc_id: r for r in surrogates.replace_personal_data(spark.createDataFrame(docs, "doc_id long, text string"), "key").collect()}
    found = re.fullmatch(r"Mr (\w+) (\w+) came\. (\w+ \w+) said that (\w+)'s wife Anna knew (\w+)\. Ms (\w+ \w+) and Smithers left; (\w+ \w+) smiled\.", out[1].text)
    assert found[3] == f"{found[1]} {found[2]}" != "John Smith" and found[4] == found[2] and found[5] == found[1] and found[6] == found[7] != "Eva Berg"
    assert out[1].n_replaced == 6 and out[2].text == docs[1][1]


def test_surrogates_of_many_values_are_distinct(spark):
    letters = "abcdefghijklmnopqr"
    docs = [(i, f"Mr Inv{letters[i // 324]}{letters[i // 18 % 18]}{letters[i % 18]} Made") for i in range(5000)]
    out = surrogates.replace_personal_data(spark.createDataFrame(docs, "doc_id long, text string"), "key").collect()
    assert len({r.text for r in out}) == 5000 and not any(re.search("[0-9]", r.text) for r in out)


def test_mix_meets_targets(spark):
    draw = random.Random(2)
    docs = [(i, " ".join(["w"] * draw.choice([0, 5, 40, 200])) or None, draw.choice(["a", "b", "c", "d", None])) for i in range(2000)]
    rows = mixing.mix_sources(spark.createDataFrame(docs, "doc_id long, text string, source string")).collect()
    sizes, taken, targets = Counter(), Counter(), {}
    for r in rows:
        assert r.taken in (0, r.size, 2 * r.size)
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        targets[r.source] = r.target
    assert abs(sum(targets.values()) - 1.5 * sum(sizes.values())) < 1e-6 * sum(sizes.values())
    assert all(targets[s] <= 2 * sizes[s] + 1e-6 and abs(taken[s] - targets[s]) <= 0.01 * targets[s] for s in sizes)
    assert mixing.mix_sources(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0


def test_classifier_on_held_out_documents(spark):
    draw = random.Random(3)
    docs, labels = [], []
    for i in range(900):
        text, low, toxic = words(draw, 60), i % 5 == 0, i % 7 == 0
        if toxic:
            text[3:6] = ["insult", "slur", "insult"]
        docs.append((i, " ### ".join(text) if low else " ".join(text), draw.choice(["en", None]), "s"))
        if i < 600:
            labels.append((i, int(not low), int(toxic)))
    docs += [(1000, None, None, None), (1001, "", "en", "s")]
    judged = quality.judge_documents(spark.createDataFrame(docs, "doc_id long, text string, lang string, source string"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    right = [r.accepted == (r.doc_id % 5 != 0 and r.doc_id % 7 != 0) for r in judged if 600 <= r.doc_id < 900]
    assert len(judged) == 902 and sum(right) >= 0.98 * len(right)


def test_classifier_learns_a_rare_class(spark):
    draw = random.Random(4)
    docs = []
    for i in range(40_000):
        text = words(draw, 12)
        if i % 1000 == 7:  # 40 invented toxic documents
            text[3:6] = ["insult", "slur", "insult"]
        docs.append((i, " ".join(text), "en", "news.example.com"))
    labels = spark.range(40_000).selectExpr("id AS doc_id", "1 AS quality", "cast(id % 1000 = 7 AS int) AS toxic")
    judged = quality.judge_documents(spark.createDataFrame(docs, "doc_id long, text string, lang string, source string"), labels)
    assert {r.doc_id for r in judged.where("NOT accepted").collect()} == {i for i in range(40_000) if i % 1000 == 7}


def test_classifier_without_documents_or_labels(spark):
    docs, labels = "doc_id long, text string, lang string, source string", "doc_id long, quality int, toxic int"
    assert quality.judge_documents(spark.createDataFrame([], docs), spark.createDataFrame([(1, 1, 0)], labels)).count() == 0
    assert quality.judge_documents(spark.createDataFrame([(1, "a b", None, None)], docs), spark.createDataFrame([], labels)).first().accepted
    assert quality.hash_of("news.example.com") != quality.hash_of("spam.example.com")


def test_scores_are_by_smoothed_counts_and_beat_them(spark, texts):
    out = {r.doc_id: r for r in language_model.score_documents(spark.createDataFrame(texts, "doc_id long, text string"), "doc_id % 5 = 1").collect()}
    tokens = {i: [*(t or "").lower().split(), None] for i, t in texts}
    counts = Counter(w for i, own in tokens.items() if i % 5 != 1 for w in own)
    total = sum(counts.values())
    for i, own in tokens.items():
        base = sum(np.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in own)
        assert (out[i].n_tokens, out[i].n_known, out[i].train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert out[i].base_score == pytest.approx(base) and out[i].score < 0


def test_model_learns_from_every_training_document(spark, monkeypatch):
    # each of these is the only one that may be learnt from
    text = "the cat sat on the mat and the dog sat on the cat"
    score = lambda i: language_model.score_documents(spark.createDataFrame([(i, text)], "doc_id long, text string"), "false").first().score
    trained = [score(i) for i in (2, 3)]
    monkeypatch.setattr(language_model, "ROUNDS", 0)
    assert score(2) not in trained


def test_training_tells_what_was_likely_before_it():
    classes = np.random.Generator(np.random.PCG64(3)).integers(0, language_model.CLASSES, 300)
    model = attention.start() | attention.follow(np.ones((language_model.CLASSES, language_model.CLASSES)))
    inputs, context, place = attention.windows(classes, np.array([100, 300]), 0, language_model.CLASSES)
    targets = np.full(inputs.size, -1)
    targets[place] = classes
    targets = targets.reshape(inputs.shape)
    expected = attention.log_probabilities(model, inputs, context, targets)
    assert attention.train(model, inputs, context, targets, 0.0) == pytest.approx(expected, abs=1e-4)


def test_scores_do_not_depend_on_the_size_of_the_word_table(spark, monkeypatch):
    # tasks that train on nothing leave the model and its mixture as they start
    monkeypatch.setattr(language_model, "ROUNDS", 0)
    draw = random.Random(6)
    documents = spark.createDataFrame([(i, " ".join(words(draw, 30))) for i in range(60)] + [(60, None)], "doc_id long, text string")
    scores = lambda: {r.doc_id: (r.n_known, r.base_score, r.score) for r in language_model.score_documents(documents, "doc_id % 5 = 1").collect()}
    whole = scores()
    monkeypatch.setattr(language_model, "FREQUENT_WORDS", 10)
    assert {i: pytest.approx(x) for i, x in whole.items()} == scores()


def test_words_are_spelled_once_for_all_texts(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], language_model.VOCABULARY), "rb") as file:
        subwords = language_model.Subwords(file.read())
    spelled, keep = [], subwords._keep
    monkeypatch.setattr(subwords, "_keep", lambda hashes, new: spelled.extend(new) or keep(hashes, new))

    def ids(text: str) -> list[list[int]]:
        _, _, raw, starts, ends, _, hashes = next(language_model._split(pa.array([text])))
        flat, begins, which = subwords.of(raw, starts, ends, hashes)
        return [flat[begins[w]:begins[w + 1]].tolist() for w in which]

    expected = lambda text: [subwords.encoding.encode_ordinary(f" {w}") for w in text.lower().split()]
    for text in ("The unforgettable cat", "a cat unforgettable the", "Zürich cat"):
        assert ids(text) == expected(text)
    assert sorted(spelled) == sorted(w.encode() for w in ("the", "unforgettable", "cat", "a", "zürich"))
    monkeypatch.setattr(language_model, "KEPT_WORDS", 2)
    assert ids("cat dog the") == expected("cat dog the")
    assert len(subwords.kept) == 3
