"""Scoring whole documents with a language model learnt from the corpus itself.

All counts cover every training document, and the attention model is trained on each of
them once: every round takes its own share of the documents, tasks train on their own
rows, and their parameters are averaged.

A word's probability is a mixture: the attention model spells it in subwords, and a table
of frequent words gives its share of the corpus. The mixture's weight is fitted too.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triptych.llm import attention
from triptych.llm.stored import stored
from triptych.llm.words import SLICE_BYTES, SPACES, text_slices, word_bounds, word_hashes
from triptych.sources.storage import read_table

#: Rank file of the subword vocabulary, in the folder of tokenizers.
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words that every task holds with their counts; the counts of the others are joined.
FREQUENT_WORDS = 1 << 20
#: Words whose subwords a worker keeps; beyond that it starts anew.
KEPT_WORDS = 1 << 18
#: Bytes of text whose words are spelled out and scored at once.
SCORED_BYTES = 1 << 20
#: Output classes: the most frequent subwords have their own, the others share the last ones by frequency.
CLASSES, SHARED_CLASSES = attention.GROUPS**2, 16
#: Times that the tasks' parameters are averaged; each round trains on documents of its own.
ROUNDS = 2

#: Stands for the end of a text among word hashes.
END = np.uint64(1)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Subwords:
    """Subword ids of words, each encoded with a space before it and kept for the texts that follow."""

    def __init__(self, ranks: bytes):
        import tiktoken
        ranked = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self.end = max(ranked.values()) + 1
        self.encoding = tiktoken.Encoding("subwords", pat_str=PATTERN, mergeable_ranks=ranked, special_tokens={})
        self.sizes = np.zeros(self.end + 1, np.int64)
        self.sizes[list(ranked.values())] = list(map(len, ranked))
        self._forget()

    def _forget(self) -> None:
        # hashes of the words that are kept, in order; where each one's ids begin among all ids, and how many it has
        self.kept, self.begins, self.lengths, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)

    def _missing(self, distinct: np.ndarray) -> np.ndarray:
        if not len(self.kept):
            return np.arange(len(distinct))
        return np.flatnonzero(self.kept[np.minimum(np.searchsorted(self.kept, distinct), len(self.kept) - 1)] != distinct)

    def _keep(self, hashes: np.ndarray, words: list[bytes]) -> None:
        ids = np.array(self.encoding.encode_ordinary((b" " + b" ".join(words)).decode("utf-8", "replace")), np.int32)
        begins = np.searchsorted(np.cumsum(self.sizes[ids]) - self.sizes[ids], np.cumsum([0, *(len(w) + 1 for w in words)]))
        kept = np.r_[self.kept, hashes]
        order = np.argsort(kept, kind="stable")
        self.kept, self.begins, self.lengths = kept[order], np.r_[self.begins, begins[:-1] + len(self.ids)][order], np.r_[self.lengths, np.diff(begins)][order]
        self.ids = np.r_[self.ids, ids]

    def of(self, raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of the distinct words one after another, where each begins (and the end), and each word's number."""
        distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        missing = self._missing(distinct)
        if len(self.kept) + len(missing) > KEPT_WORDS:
            self._forget()
            missing = np.arange(len(distinct))
        if len(missing):
            text = _LOWER[raw].tobytes()
            self._keep(distinct[missing], [text[a:z] for a, z in zip(starts[first[missing]].tolist(), ends[first[missing]].tolist(), strict=True)])
        place = np.searchsorted(self.kept, distinct)
        begins = np.r_[0, np.cumsum(self.lengths[place])]
        return self.ids[np.repeat(self.begins[place] - begins[:-1], self.lengths[place]) + np.arange(begins[-1])], begins, which


@lru_cache(maxsize=1)
def _subwords(ranks: bytes) -> Subwords:
    """One for all tasks of a worker."""
    return Subwords(ranks)


def _split(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple]:
    for first, last, raw, offsets in text_slices(column, slice_bytes):
        starts, ends, words = word_bounds(raw, offsets, SPACES)
        yield first, last, raw, starts, ends, words, word_hashes(raw, starts, ends)


#: Kinds of counts.
WORD, SUBWORD, FOLLOWING = 0, 1, 2


def _counter(ranks: bytes, classes: np.ndarray | None):
    """Counts in training texts and in all texts: of words and subwords, or with ``classes`` of those that follow each other."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords = _subwords(ranks)
        for batch in batches:
            training = ~batch.column("held_out").to_numpy(zero_copy_only=False)
            pieces, follow = np.zeros(subwords.end + 1, np.int64), np.zeros(CLASSES * CLASSES, np.int64)
            keys, known, total = [np.array([END])], [np.array([training.sum()])], [np.array([len(training)])]
            for first, last, raw, starts, ends, words, hashes in _split(batch.column("text")):
                ids, begins, which = subwords.of(raw, starts, ends, hashes)
                flat, _, tokens_end = _tokens(subwords, ids, begins, which, words)
                taught = np.repeat(training[first:last], np.diff(np.r_[0, tokens_end]))
                if classes is not None:
                    own = classes[flat]
                    follow += np.bincount((np.r_[classes[subwords.end], own[:-1]] * CLASSES + own)[taught], minlength=len(follow))
                    continue
                pieces += np.bincount(flat[taught], minlength=len(pieces))
                n, distinct = len(begins) - 1, np.zeros(len(begins) - 1, np.uint64)
                distinct[which] = hashes
                keys.append(distinct)
                known.append(np.bincount(which, np.repeat(training[first:last], np.diff(words)), minlength=n))
                total.append(np.bincount(which, minlength=n))
            used, pairs = np.flatnonzero(pieces), np.flatnonzero(follow)
            if classes is not None:
                keys, known, total = [np.zeros(0, np.uint64)], [np.zeros(0)], [np.zeros(0)]
            words_, known_, total_ = np.concatenate(keys).view(np.int64), np.concatenate(known), np.concatenate(total)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.repeat(np.array([WORD, SUBWORD, FOLLOWING], np.int32), [len(words_), len(used), len(pairs)])),
                pa.array(np.concatenate([words_, used, pairs])),
                pa.array(np.concatenate([known_, pieces[used], follow[pairs]]).astype(np.int64)),
                pa.array(np.concatenate([total_, pieces[used], follow[pairs]]).astype(np.int64))], names=["kind", "key", "known", "total"])
    return run


def _tokens(subwords: Subwords, ids: np.ndarray, begins: np.ndarray, which: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Subword ids of whole texts, each with an end; where each word begins in them, ends included; where each text ends."""
    sizes = np.insert(np.diff(begins)[which], words[1:], 1)
    first = np.cumsum(sizes) - sizes
    at = np.insert(begins[:-1][which], words[1:], len(ids))
    return np.append(ids, subwords.end)[np.repeat(at - first, sizes) + np.arange(int(sizes.sum()))], first, np.cumsum(sizes)[words[1:] + np.arange(len(words) - 1)]


def _laid_out(subwords: Subwords, classes: np.ndarray, raw, starts, ends, words, hashes):
    """Subword ids of whole texts, each word's first, and the model's inputs, context, targets and the tokens' places among them."""
    flat, first, tokens_end = _tokens(subwords, *subwords.of(raw, starts, ends, hashes), words)
    own = classes[flat]
    inputs, context, place = attention.windows(own, tokens_end, int(classes[subwords.end]), CLASSES)
    targets = np.full(inputs.size, -1, np.int64)
    targets[place] = own
    return flat, first, inputs, context, targets.reshape(inputs.shape), place


def _flat(model: dict[str, np.ndarray]) -> np.ndarray:
    return np.concatenate([model[n].reshape(-1) for n in attention.TRAINED])


def _shaped(model: dict[str, np.ndarray], flat: np.ndarray) -> dict[str, np.ndarray]:
    out, at = dict(model), 0
    for n in attention.TRAINED:
        out[n] = flat[at:at + model[n].size].reshape(model[n].shape).astype(np.float32)
        at += model[n].size
    return out


def _trainer(ranks: bytes, classes: np.ndarray, model: dict[str, np.ndarray], frequent, within: np.ndarray):
    """Rows ``(place, value, weight)`` of trained parameters and the mixture's weight, multiplied by the tokens seen."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords = _subwords(ranks)
        own, tokens, shares = dict(model), 0, []
        for name in attention.TRAINED:
            own[name] = model[name].copy()
        for batch in batches:
            for _, _, raw, starts, ends, words, hashes in _split(batch.column("text"), SCORED_BYTES):
                flat, first, inputs, context, targets, place = _laid_out(subwords, classes, raw, starts, ends, words, hashes)
                real = targets.reshape(-1) >= 0
                spelled = attention.train(own, inputs, context, targets, 0.01).reshape(-1)[place] + within[flat]
                tokens += int(real.sum())
                spelled = np.exp(np.add.reduceat(spelled, first).astype(np.float64)) if len(first) else np.ones(1)
                share = np.maximum(frequent.value.shares(np.insert(hashes, words[1:], END), 1), 0)
                weight = 0.5
                for _ in range(12):
                    weight = float(np.mean(weight * share / (weight * share + (1 - weight) * spelled + 1e-300)))
                shares.append((weight, len(share)))
        if tokens:
            values = np.r_[_flat(own), np.average([w for w, _ in shares], weights=[n for _, n in shares])]
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values * tokens), pa.array(np.full(len(values), float(tokens)))], names=["place", "value", "weight"])
    return run


class FrequentWords:
    """Training counts of the corpus's most frequent words."""

    def __init__(self, hashes: np.ndarray, counts: np.ndarray, tokens: int):
        order = np.argsort(hashes)
        self.hashes, self.counts, self.tokens = hashes[order], counts[order], tokens

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Each word's count, or -1 if it is not among them."""
        if not len(self.hashes):
            return np.full(len(hashes), -1)
        distinct, which = np.unique(hashes, return_inverse=True)
        place = np.minimum(np.searchsorted(self.hashes, distinct), len(self.hashes) - 1)
        return np.where(self.hashes[place] == distinct, self.counts[place], -1)[which]

    def shares(self, hashes: np.ndarray, without: int = 0) -> np.ndarray:
        """Each word's share of the training corpus, less ``without`` occurrences; 0 if it is not among them."""
        return np.maximum(self.find(hashes) - without, 0) / max(1, self.tokens)


def _scorer(ranks: bytes, classes: np.ndarray, model: dict[str, np.ndarray], frequent, within: np.ndarray, weight: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords = _subwords(ranks)
        for batch in batches:
            n_tokens, n_known, logs, scores, rare, spelling = [], [], [], [], [], []
            for _, _, raw, starts, ends, words, hashes in _split(batch.column("text"), SCORED_BYTES):
                flat, first, inputs, context, targets, place = _laid_out(subwords, classes, raw, starts, ends, words, hashes)
                spelled = attention.log_probabilities(model, inputs, context, targets).reshape(-1)[place] + within[flat]
                spelled = np.add.reduceat(spelled.astype(np.float64), first)
                keyed = np.insert(hashes, words[1:], END)
                count = frequent.value.find(keyed)
                share = np.maximum(count, 0) / max(1, frequent.value.tokens)
                with np.errstate(divide="ignore"):
                    word = np.logaddexp(np.log(weight * share), np.log(1 - weight) + spelled) / np.log(10)
                begin = words[:-1] + np.arange(len(words) - 1)
                n_tokens.append(np.diff(words) + 1)
                n_known.append(np.add.reduceat(count > 0, begin, dtype=np.int64))
                logs.append(np.add.reduceat(np.where(count >= 0, np.log10(np.maximum(count, 0) + 0.5), 0), begin))
                # the mixture needs the counts of rare words, which are joined later
                scores.append(np.add.reduceat(np.where(count >= 0, word, 0), begin))
                cut = np.r_[begin, len(keyed)]
                rare += [x[c < 0].view(np.int64) for x, c in ((keyed[a:z], count[a:z]) for a, z in zip(cut[:-1], cut[1:], strict=True))]
                spelling.append(spelled[count < 0])
            joined = lambda x: pa.array(np.concatenate(x) if x else np.zeros(0))
            ends = pa.array(np.cumsum([0, *map(len, rare)], dtype=np.int32))
            lists = [pa.ListArray.from_arrays(ends, pa.array(x)) for x in (np.concatenate([np.zeros(0, np.int64), *rare]), np.concatenate([np.zeros(0), *spelling]))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("held_out"), joined(n_tokens).cast(pa.int64()), joined(n_known).cast(pa.int64()), joined(logs), joined(scores), *lists],
                                             names=["doc_id", "held_out", "n_tokens", "n_known", "logs", "score", "rare", "spelled"])
    return run


def _column(counts: DataFrame, size: int) -> np.ndarray:
    """Training counts by key, of which there are at most ``size``."""
    table, out = counts.select("key", "known").toArrow(), np.zeros(size)
    out[table["key"].to_numpy()] = table["known"].to_numpy()
    return out


def _classes(used: np.ndarray) -> np.ndarray:
    """The class of each subword id, by how often it is used."""
    order, classes, alone = np.argsort(-used, kind="stable"), np.empty(len(used), np.int64), CLASSES - SHARED_CLASSES
    classes[order[:alone]] = np.arange(alone)
    mass = np.cumsum(used[order[alone:]] + 0.5)
    classes[order[alone:]] = alone + np.minimum((mass / mass[-1] * SHARED_CLASSES).astype(int), SHARED_CLASSES - 1)
    return classes


def score_documents(documents: DataFrame, held_out: str = "coalesce(pmod(crc32(cast(doc_id AS string)), 5) = 1, false)", tokenizer_dir: str | None = None) -> DataFrame:
    """Learn from the rows of ``documents(doc_id, text)`` that are not ``held_out`` and score all of them.

    A-Z is lower-cased. A text's tokens are its words, separated by ASCII white space, and
    one end. Null and empty texts are an end alone. Repeated rows are counted and scored
    each. Other columns are ignored. ``tokenizer_dir`` holds the vocabulary file and
    defaults to the environment variable TOKENIZER_DIR.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``:
    known tokens occur in training texts, ``base_score`` is the log10 probability by
    smoothed word counts, and ``score`` that by the language model.
    """
    spark = documents.sparkSession
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        ranks = file.read()
    texts = documents.select("doc_id", "text", F.expr(held_out).alias("held_out"))
    training = texts.where(~F.col("held_out"))
    counted = lambda rows, classes: rows.mapInArrow(_counter(ranks, classes), "kind int, key long, known long, total long").groupBy("kind", "key").agg(F.sum("known").alias("known"), F.sum("total").alias("total"))
    end = Subwords(ranks).end
    counts = stored(counted(texts, None), "counts")
    words = counts.where(F.col("kind") == WORD)
    # how many words occur 1, 2, 4, 8, ... times
    sizes = words.groupBy(F.floor(F.log2("total")).alias("power")).agg(F.count("*").alias("n"), F.sum("known").alias("known"), F.count_if(F.col("known") > 0).alias("distinct")).collect()
    tokens, vocabulary = sum(r.known for r in sizes), sum(r.distinct for r in sizes)
    held, least = 0, 0
    for r in sorted(sizes, key=lambda r: -r.power):
        held += r.n
        if held > FREQUENT_WORDS:
            least = 2 ** (r.power + 1)
            break
    table = words.where(F.col("total") >= least).select("key", "known").toArrow()
    frequent = spark.sparkContext.broadcast(FrequentWords(table["key"].to_numpy().view(np.uint64), table["known"].to_numpy(), tokens))

    used = _column(counts.where(F.col("kind") == SUBWORD), end + 1)
    classes, used = _classes(used), used + 0.5
    of_class = np.bincount(classes, used, CLASSES)
    within = np.log(used / of_class[classes]).astype(np.float32)
    follow = _column(counted(training, classes), CLASSES * CLASSES).reshape(CLASSES, CLASSES) + 10 * of_class / of_class.sum()
    model = attention.start() | attention.follow(follow)
    weight = 0.5
    for turn in range(ROUNDS):
        trained = (training.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(ROUNDS)) == turn).select("text").mapInArrow(_trainer(ranks, classes, model, frequent, within), "place long, value double, weight double")
                   .groupBy("place").agg(F.sum("value").alias("value"), F.sum("weight").alias("weight")).toArrow())
        if trained.num_rows:
            values = np.zeros(trained.num_rows)
            values[trained["place"].to_numpy()] = trained["value"].to_numpy() / trained["weight"].to_numpy()
            model, weight = _shaped(model, values[:-1]), float(np.clip(values[-1], 0.01, 0.99))

    scored = stored(texts.mapInArrow(_scorer(ranks, classes, model, frequent, within, weight),
                                     "doc_id long, held_out boolean, n_tokens long, n_known long, logs double, score double, rare array<bigint>, spelled array<double>")
                    .withColumn("row", F.monotonically_increasing_id()), "scored")
    mixed = F.log10(weight * F.col("known") / max(1, tokens) + (1 - weight) * F.exp("one.spelled"))
    # a word that is spelled out as all but impossible would vanish in the sum of both
    safe = F.when(F.col("known") == 0, np.log10(1 - weight) + F.col("one.spelled") / np.log(10)).otherwise(mixed)
    rest = (scored.select("row", F.explode(F.arrays_zip("rare", "spelled")).alias("one")).join(words.where(F.col("total") < least).select("key", "known"), F.col("one.rare") == F.col("key"))
            .groupBy("row").agg(F.sum(F.log10(F.col("known") + 0.5)).alias("more"), F.count_if(F.col("known") > 0).alias("more_known"), F.sum(safe).alias("more_score")))
    smoothing = float(np.log10(tokens + 0.5 * (vocabulary + 1)))
    return scored.join(rest, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("more", F.lit(0.0)) - F.col("n_tokens") * smoothing).alias("base_score"),
        (F.col("score") + F.coalesce("more_score", F.lit(0.0))).alias("score"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the ``documents`` table, learning from four fifths of it."""
    return score_documents(read_table(spark, tables_dir, "documents"))
