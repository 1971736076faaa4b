"""Main text of web pages by a conditional random field over their blocks of text.

A page is a sequence of leaf blocks. Each has features of its ancestors' tags, classes and
ids, and of its text; neighbours influence each other. Weights are trained on labelled
pages, and the best labelling of a page is found by Viterbi decoding.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from triptych.llm.labelled_pages import labelled_page
from triptych.sources.storage import read_table

#: Labelled pages that the weights are trained on, and passes over them.
TRAINING_PAGES, PASSES = 400, 60

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(script|style|template|noscript|title|svg|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)
    |<(/?)([a-z][a-z0-9:-]*)([^>"']*+(?:"[^"]*+"[^>"']*+|'[^']*+'[^>"']*+)*+)>|<(/?)([a-z][a-z0-9:-]*)([^>]*)>|<[!?/][^>]*>""", re.DOTALL | re.IGNORECASE | re.VERBOSE)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
#: Elements that run inside a line of text.
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end when another of them begins.
CLOSED_BY_NEXT = [{"p"}, {"li"}, {"dt", "dd"}, {"tr"}, {"td", "th"}, {"option"}]


@lru_cache(100_000)
def _own_features(tag: str, attributes: str) -> frozenset[str]:
    names = " ".join(filter(None, (x for m in _NAMED.findall(attributes) for x in m))).lower()
    return frozenset([f"in {tag}", *(f"named {x}" for x in re.split(r"[^a-z]+", names) if x)])


def leaf_blocks(page: str) -> list[tuple[str, str, frozenset[str], int]]:
    """Text, tag, ancestors' features and linked characters of each block of a page that has text."""
    blocks, pieces = [], []
    stack: list[tuple[str, frozenset[str]]] = [("", frozenset())]
    open_: Counter[str] = Counter()  # open elements by tag, so that only end tags that have one are searched for
    linked, in_link, at = 0, False, 0

    def close() -> None:
        nonlocal linked
        if pieces:
            text = " ".join(html.unescape("".join(pieces)).split())
            if text:
                blocks.append((text, *stack[-1], linked))
            pieces.clear()
        linked = 0

    def leave(tag: str) -> None:
        """End the innermost open element ``tag`` and all inside it."""
        while True:
            ended = stack.pop()[0]
            open_[ended] -= 1
            if ended == tag:
                break

    for m in _TAG.finditer(page):
        if m.start() > at:
            pieces.append(page[at:m.start()])
            linked += (m.start() - at) * in_link
        at = m.end()
        tag = (m[3] or m[6] or "").lower()
        ends = m[2] or m[5]
        if tag == "br":
            pieces.append(" ")
        elif tag == "a":
            in_link = not ends
        elif tag and tag not in INLINE:
            close()
            if ends:
                if open_[tag]:
                    leave(tag)
            elif tag not in VOID:
                if tag == "tr" and stack[-1][0] in ("td", "th"):  # a row ends the cell and the row before it
                    leave(stack[-1][0])
                for group in CLOSED_BY_NEXT:
                    if stack[-1][0] in group and (tag in group or "p" in group):
                        leave(stack[-1][0])
                features = _own_features(tag, m[4] or m[7] or "")
                open_[tag] += 1
                stack.append((tag, stack[-1][1] if features <= stack[-1][1] else stack[-1][1] | features))
    pieces.append(page[at:])
    close()
    return blocks


def _text_features(text: str, tag: str, linked: int) -> tuple[str, ...]:
    words = text.count(" ") + 1
    return (f"tag {tag}", f"words {min(words.bit_length(), 6)}", f"linked {min(4, 4 * linked // len(text))}", f"ends {text[-1] in '.!?:\"”»'}", f"sign {'©' in text}")


def _forward(scores: np.ndarray, change: np.ndarray) -> np.ndarray:
    out = scores.copy()
    for i in range(1, len(out)):
        out[i] += np.logaddexp(out[i - 1, 0] + change[0], out[i - 1, 1] + change[1])
    return out


class MainText:
    """The random field: a weight for each feature of main text, and for each change of label."""

    def __init__(self, pages: int = TRAINING_PAGES):
        self.weights: dict[str, float] = {}
        self.change = np.zeros((2, 2))
        self.known: dict[frozenset[str], float] = {}
        sequences, names = [], {}
        for seed in range(pages):
            page, main = labelled_page(seed)
            blocks = leaf_blocks(page)
            features = [[names.setdefault(f, len(names)) for f in (*_text_features(text, tag, linked), *around)] for text, tag, around, linked in blocks]
            sequences.append((features, np.array([text in main for text, *_ in blocks], int)))
        weights, squares = np.zeros(len(names)), np.full(len(names), 1e-6)
        for _ in range(PASSES):
            gradient, steps = -1e-3 * weights * pages, np.zeros((2, 2))
            for features, labels in sequences:
                scores = np.zeros((len(labels), 2))
                scores[:, 1] = [weights[f].sum() for f in features]
                ahead = _forward(scores, self.change)
                behind = _forward(scores[::-1], self.change.T)[::-1]
                total = np.logaddexp(*ahead[-1])
                chance = np.exp(ahead + behind - scores - total)
                for f, error in zip(features, labels - chance[:, 1], strict=True):
                    gradient[f] += error
                pair = np.exp(ahead[:-1, :, None] + self.change + behind[1:, None, :] - total)
                steps -= pair.sum(0)
                np.add.at(steps, (labels[:-1], labels[1:]), 1)
            squares += gradient**2
            weights += 0.5 * gradient / np.sqrt(squares)
            self.change += 0.5 * steps / pages
        self.weights = {name: float(weights[i]) for name, i in names.items()}

    def extract(self, page: str) -> str:
        """The page's main blocks, joined by line feeds."""
        blocks = leaf_blocks(page)
        (stay, leave), (enter, keep) = self.change.tolist()
        other, main, back = 0.0, 0.0, []
        for text, tag, around, linked in blocks:
            score = self.known.get(around)
            if score is None:
                score = self.known[around] = sum(self.weights.get(f, 0) for f in around)
            score += sum(self.weights.get(f, 0) for f in _text_features(text, tag, linked))
            if back:
                from_main = (main + enter > other + stay, main + keep > other + leave)
                other, main = max(other + stay, main + enter), max(other + leave, main + keep) + score
            else:
                from_main, main = (False, False), score
            back.append(from_main)
        label, chosen = main > other, []
        for (text, *_), from_main in zip(reversed(blocks), reversed(back), strict=True):
            if label:
                chosen.append(text)
            label = from_main[label]
        return "\n".join(reversed(chosen))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add ``text`` to ``pages(page_id, url, html)``: each page's main text, empty if there is none.

    Character references are decoded, white space inside a block becomes one space, and
    blocks are joined by line feeds in their order. Null pages are empty. Repeated rows give
    equal texts. Returns ``page_id, url, text, n_chars``; other columns are ignored.
    """
    model = MainText()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [model.extract(page or "") for page in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(list(map(len, texts)), pa.int64())], names=["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every row of ``pages``."""
    return extract_main_text(read_table(spark, tables_dir, "pages"))
