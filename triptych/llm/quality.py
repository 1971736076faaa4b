"""Rejecting low-quality and toxic documents by co-training.

Two classifiers see different sides of a document: the text view its distinct words, their
beginnings and runs of punctuation, the metadata view its language, source, length and make-up. Over rounds, each
labels unlabelled documents that it is sure of for the other. Calibration on labelled rows
set aside decides how far each view counts.

Every document without a label takes part. They are dealt out in blocks, each view is
fitted on every block together with the labelled sample, and the weights are averaged.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triptych.llm.stored import stored
from triptych.llm.words import NON_ALPHANUMERIC, SPACES, mix, text_slices, word_bounds, word_hashes
from triptych.sources.storage import read_table

#: Labelled documents that the classifiers are fitted on, at most, of each combination of the two labels.
LABELLED = 1500
#: Unlabelled documents that are labelled together.
BLOCK = 20_000
#: Hash buckets of the text view and of language and source in the metadata view.
TEXT_BUCKETS, NAMES = 1 << 18, 64
#: Rounds of exchange, and how sure a view must be to label a document.
ROUNDS, SURE = 3, 0.98
#: Bytes of a word's beginnings, which inflected forms have in common.
BEGINNINGS = (4, 5, 6)
#: Features of the text view that tell the classes apart best; no others are used.
TELLING = 300

_PUNCTUATION = np.zeros(256, bool)
_PUNCTUATION[33:127] = NON_ALPHANUMERIC[33:127]
_UPPER, _DIGIT = np.zeros(256, bool), np.zeros(256, bool)
_UPPER[65:91], _DIGIT[48:58] = True, True
_FORM = 9  # numbers of a text's make-up


def _views(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each row of ``text, lang, source`` the buckets of its text view and the numbers of its metadata view."""
    names = [[hash_of(f"{kind}={value}") for value in batch.column(kind).to_pylist()] for kind in ("lang", "source")]
    row = 0
    for _, _, raw, offsets in text_slices(batch.column("text")):
        words = word_bounds(raw, offsets, NON_ALPHANUMERIC)
        marks = word_bounds(raw, offsets, ~_PUNCTUATION)
        spaced = word_bounds(raw, offsets, SPACES)[2]
        heads = [mix(word_hashes(raw, words[0], np.minimum(words[1], words[0] + size)) + np.uint64(size)) for size in BEGINNINGS]
        found, signs = word_hashes(raw, *words[:2]), word_hashes(raw, *marks[:2])
        sums = [np.concatenate([[0], np.cumsum(table[raw])]) for table in (_PUNCTUATION, _UPPER, _DIGIT, np.arange(256) == 10)]
        for i in range(len(offsets) - 1):
            own, own_signs = found[words[2][i]:words[2][i + 1]], signs[marks[2][i]:marks[2][i + 1]]
            buckets = np.unique(np.concatenate([own, own_signs, *[head[words[2][i]:words[2][i + 1]] for head in heads]]) >> np.uint64(46)).astype(np.int64)
            size, n = offsets[i + 1] - offsets[i] + 1, len(own) + 1
            share = [10 * (s[offsets[i + 1]] - s[offsets[i]]) / size for s in sums]
            form = np.zeros(_FORM + NAMES)
            form[:_FORM] = [*share, np.log1p(size) / 5, 3 * len(np.unique(own)) / n, size / n / 10, 3 * len(own_signs) / (spaced[i + 1] - spaced[i] + 1), 1]
            for kind in names:
                form[_FORM + kind[row] % NAMES] += 0.3
            yield buckets, form
            row += 1


def hash_of(name: str) -> int:
    """A number for a name that is the same in every process."""
    return int.from_bytes(hashlib.blake2b(name.encode(), digest_size=7).digest())


def _seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = list(_views(batch))
        yield pa.RecordBatch.from_arrays([batch.column("low"), batch.column("toxic"), pa.array([b for b, _ in rows], pa.list_(pa.int64())), pa.array([f for _, f in rows], pa.list_(pa.float64()))],
                                         names=["low", "toxic", "buckets", "form"])


def _seen_before(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The views of rows that hold them already."""
    for buckets, form in zip(batch.column("buckets"), batch.column("form"), strict=True):
        yield buckets.values.to_numpy(), form.values.to_numpy()


def _told(telling: dict[str, np.ndarray], views=_views, kept: tuple[str, ...] = ()):
    """Each document's places among the telling features of each label, its metadata view, and the columns ``kept``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = {name: np.full(TEXT_BUCKETS, -1) for name in telling}
        for name, buckets in telling.items():
            places[name][buckets] = np.arange(len(buckets))
        for batch in batches:
            found, forms = {name: [] for name in telling}, []
            for buckets, form in views(batch):
                forms.append(form)
                for name in telling:
                    own = places[name][buckets]
                    found[name].append(own[own >= 0])
            yield pa.RecordBatch.from_arrays([*(pa.array(x, pa.list_(pa.int32())) for x in found.values()), pa.array(forms, pa.list_(pa.float32())), *map(batch.column, kept)],
                                             names=[*(f"at_{name}" for name in telling), "form", *kept])
    return run


def _fitted(rows: np.ndarray, target: np.ndarray, keep: float, steps: int, start: np.ndarray | None = None, weight: np.ndarray | float = 1.0) -> np.ndarray:
    """Weights of a logistic regression, by gradient steps from ``start`` or from 0."""
    weights = np.zeros(rows.shape[1], rows.dtype) if start is None else start.copy()
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        error = (1 / (1 + np.exp(-np.clip(rows @ weights, -50, 50))) - target) * weight
        gradient = error.astype(rows.dtype) @ rows / max(1, len(target)) + keep * weights
        first += 0.1 * (gradient - first)
        second += 0.01 * (gradient**2 - second)
        weights -= 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-9)
    return weights


def _text_view(places: pa.Array) -> np.ndarray:
    """A column for each telling feature, and a constant."""
    out = np.zeros((len(places), TELLING + 1), np.float32)
    out[:, TELLING] = 1
    out[np.repeat(np.arange(len(places)), places.value_lengths().to_numpy(zero_copy_only=False)), places.flatten().to_numpy()] = 1
    return out


def _form_view(form: pa.Array) -> np.ndarray:
    return form.flatten().to_numpy(zero_copy_only=False).astype(np.float32).reshape(len(form), _FORM + NAMES)


def co_train(text: np.ndarray, form: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Fit both views to ``target`` (1, 0, or -1 for unlabelled rows) and return the weights of the text view, then of the metadata view."""
    open_, limit = np.flatnonzero(target < 0), np.log(SURE / (1 - SURE))
    by_form, by_text = target.copy(), target.copy()  # labels for the text view, and for the metadata view
    weights = [None, None]
    for _ in range(ROUNDS):
        weights = [_fitted(view[labels >= 0], labels[labels >= 0], keep, 150 if start is None else 50, start) for view, labels, keep, start in ((text, by_form, 1e-3, weights[0]), (form, by_text, 1e-4, weights[1]))]
        if not len(open_):
            break
        for labels, view, own in ((by_text, text, weights[0]), (by_form, form, weights[1])):
            score = view[open_] @ own
            labels[open_] = np.where(score > limit, 1, np.where(score < -limit, 0, -1))
    return np.concatenate(weights).astype(float)


def _scorer(models: list[tuple[np.ndarray, np.ndarray, np.ndarray]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [[] for _ in models]
            for buckets, form in _views(batch):
                for scores, (text, meta, joint) in zip(out, models, strict=True):
                    scores.append(joint @ (text[buckets].sum() + text[TEXT_BUCKETS], form @ meta, 1.0))
            chances = [pa.array(1 / (1 + np.exp(-np.clip(np.array(scores, float), -50, 50)))) for scores in out]
            yield pa.RecordBatch.from_arrays([*batch.columns, *chances], names=[*batch.schema.names, "low_quality", "toxicity"])
    return run


def _telling(seen: DataFrame, name: str) -> np.ndarray:
    """The buckets whose share of documents differs most between those with the label and those without."""
    sizes = seen.agg(F.count_if(F.col(name) == 1).alias("with"), F.count_if(F.col(name) == 0).alias("without")).first()
    counts = seen.select(name, F.explode("buckets").alias("bucket")).groupBy("bucket").agg(F.count_if(F.col(name) == 1).alias("a"), F.count_if(F.col(name) == 0).alias("b"))
    share = (F.col("a") + F.col("b") + 1) / F.lit(sizes["with"] + sizes["without"] + 2)
    apart = F.abs(F.col("a") / F.lit(max(1, sizes["with"])) - F.col("b") / F.lit(max(1, sizes["without"]))) / F.sqrt(share * (1 - share))
    return np.array([r["bucket"] for r in counts.orderBy(F.desc(apart), "bucket").limit(TELLING).collect()], np.int64)


def _models(documents: DataFrame, labels: DataFrame) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each label the weights of the text view, of the metadata view, and of both scores together."""
    both = ["low", "toxic"]
    usable = (labels.groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("quality").alias("q"), F.min("toxic").alias("toxic"), F.max("toxic").alias("t"))
              .where("doc_id IS NOT NULL AND quality = q AND toxic = t").select("doc_id", (F.lit(1) - F.col("quality")).cast("int").alias("low"), F.col("toxic").cast("int").alias("toxic")))
    combinations = [usable.where((F.col("low") == low) & (F.col("toxic") == toxic)).orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED) for low in (0, 1) for toxic in (0, 1)]
    known = F.broadcast(stored(reduce(DataFrame.unionByName, combinations), "known"))  # at most 4 * LABELLED rows
    seen = stored(documents.join(known, "doc_id").select(*both, "text", "lang", "source").mapInArrow(_seen, "low int, toxic int, buckets array<bigint>, form array<double>"), "labelled")
    # how many labelled documents each row of the sample stands for
    stands_for = {(r["low"], r["toxic"]): r["count"] for r in usable.groupBy(*both).count().collect()}
    telling = {name: _telling(seen, name) for name in both}
    schema = "at_low array<int>, at_toxic array<int>, form array<float>"
    sample = seen.mapInArrow(_told(telling, _seen_before, ("low", "toxic")), f"{schema}, low int, toxic int").toArrow().combine_chunks()
    column = lambda name: sample[name].combine_chunks()
    targets = {name: sample[name].to_numpy().astype(int) for name in both}
    trained = [name for name in both if len(set(targets[name])) == 2]
    models = {name: (np.zeros(TEXT_BUCKETS + 1), np.zeros(_FORM + NAMES), np.array([0.0, 0.0, -50.0])) for name in both}
    if not trained:
        return list(models.values())
    aside = np.random.Generator(np.random.PCG64(6)).permutation(len(sample)) % 5 == 0
    form, texts = _form_view(column("form")), {name: _text_view(column(f"at_{name}")) for name in trained}

    def teach(rows: pa.Table) -> pa.Table:
        """Weights fitted on a block of unlabelled documents and the sample, times the block's size."""
        own, out = _form_view(rows["form"].combine_chunks()), []
        for name in trained:
            view = _text_view(rows[f"at_{name}"].combine_chunks())
            out.append(co_train(np.concatenate([texts[name][~aside], view]), np.concatenate([form[~aside], own]), np.concatenate([targets[name][~aside], np.full(len(rows), -1)])))
        weights = np.concatenate(out)
        return pa.table({"place": pa.array(range(len(weights)), pa.int32()), "total": weights * len(rows), "n": pa.array([len(rows)] * len(weights), pa.int64())})

    others = documents.join(known, "doc_id", "left_anti").select("text", "lang", "source")
    told = stored(others.mapInArrow(_told(telling), schema).withColumn("row", F.monotonically_increasing_id()), "unlabelled")
    blocks = told.groupBy(F.pmod(F.xxhash64("row"), F.lit(max(1, round(told.count() / BLOCK)))))
    taught = blocks.applyInArrow(teach, "place int, total double, n long").groupBy("place").agg((F.sum("total") / F.sum("n")).alias("weight")).orderBy("place").toArrow()
    weights = taught["weight"].to_numpy() if len(taught) else np.concatenate([co_train(texts[name][~aside], form[~aside], targets[name][~aside]) for name in trained])
    rarity = np.array([stands_for[pair] for pair in zip(*targets.values(), strict=True)]) / np.array([min(LABELLED, stands_for[pair]) for pair in zip(*targets.values(), strict=True)])
    for name, own in zip(trained, np.split(weights, len(trained)), strict=True):
        text, meta = own[:TELLING + 1], own[TELLING + 1:]
        scores = np.stack([texts[name][aside] @ text, form[aside] @ meta, np.ones(aside.sum())], 1)
        joint = _fitted(scores, targets[name][aside], 1e-5, 5000, weight=rarity[aside] / rarity[aside].mean())
        table = np.zeros(TEXT_BUCKETS + 1)
        table[telling[name]], table[TEXT_BUCKETS] = text[:len(telling[name])], text[TELLING]
        models[name] = table, meta, joint
    return list(models.values())


def judge_documents(documents: DataFrame, labels: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Judge each row of ``documents(doc_id, text, lang, source)``.

    Adds ``low_quality`` and ``toxicity``, which are chances from 0 to 1, and ``accepted``; ``labels(doc_id, quality, toxic)`` covers
    some of them with 0 or 1. A document is accepted if both chances are below a half. Null
    texts count as empty; null languages and sources are values of their own. Labels that
    are null or repeat a doc_id differently are left out. Without labels of both kinds, nothing is
    rejected for them, and an empty table gives an empty table. Of the other columns, those named in ``keep`` are returned, too.
    """
    documents = documents.select("doc_id", "text", "lang", "source", *keep)
    judged = documents.mapInArrow(_scorer(_models(documents, labels)), f"{documents._jdf.schema().toDDL()}, low_quality double, toxicity double")
    return judged.withColumn("accepted", (F.col("low_quality") < 0.5) & (F.col("toxicity") < 0.5))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every row of ``documents`` by the ``labels`` table."""
    judged = judge_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return judged.select("doc_id", "low_quality", "toxicity", "accepted")
