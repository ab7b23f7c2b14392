"""The main text of web pages, by boosted trees over the nodes of the document tree.

Every element and every run of text is judged by its subtree's text and links,
by the names that it and its ancestors carry, by depth and by its siblings.
The judgements are then made consistent from the leaves up: an element is kept
if it and the best choice below it speak for keeping, and nothing is kept inside
a dropped one.  A page that would keep nothing is judged once more without its
class names and ids, so a page that is nothing but a notice keeps its text.

The trees and the meaning of names are learned from made-up layouts, so every
run has the same model.  A NULL or empty page has an empty text.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from functools import cache
from math import log, log1p

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.boosting import BoostedTrees, fit_boosted_trees
from strata.llm.dom import Node, parse
from strata.llm.layouts import KEEP, PageMaker

TRAINING_PAGES = 600
PAGES_AT_ONCE = 200
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}


def node_features(nodes: list[Node], meaning: dict[str, float]) -> np.ndarray:
    """One row per node.  ``meaning`` gives log-odds of article text for tags and name parts."""
    n = len(nodes)
    chars, links, runs, elements, stops = ([0] * n for _ in range(5))
    children: list[int] = [0] * n
    for i in range(n - 1, -1, -1):
        node = nodes[i]
        if node.tag:
            elements[i] += 1
        else:
            chars[i], links[i], runs[i] = len(node.text), node.linked, 1
            stops[i] = node.text.count(".") + node.text.count(",")
        if node.parent >= 0:
            children[node.parent] += 1
            for total in (chars, links, runs, elements, stops):
                total[node.parent] += total[i]
    worst, best, order, before = [0.0] * n, [0.0] * n, [0] * n, 0
    seen: dict[int, int] = defaultdict(int)
    rows = []
    for i, node in enumerate(nodes):
        own = [meaning.get(name, 0.0) for name in node.names] + ([meaning.get(f"<{node.tag}>", 0.0)] if node.tag else [])
        low, high = min(own, default=0.0), max(own, default=0.0)
        up = node.parent
        worst[i], best[i] = (min(low, worst[up]), max(high, best[up])) if up >= 0 else (low, high)
        seen[up] += 1
        order[i] = seen[up]
        above = up if up >= 0 else i
        rows.append(
            (
                log1p(chars[i]),
                links[i] / (chars[i] + 1),
                chars[i] / (elements[i] + 1),
                chars[i] / (runs[i] + 1),
                stops[i] / (chars[i] + 1),
                log1p(runs[i]),
                low,
                high,
                worst[i],
                best[i],
                node.depth,
                children[above],
                order[i] / children[above] if children[above] else 1.0,
                log1p(chars[above]),
                links[above] / (chars[above] + 1),
                chars[i] / (chars[above] + 1),
                chars[i] / (chars[0] + 1),
                before / (chars[0] + 1),
                1.0 if (node.tag or nodes[above].tag) in HEADINGS else 0.0,
                0.0 if node.tag else 1.0,
            )
        )
        before += len(node.text)
    return np.array(rows, dtype=float)


def consistent_choice(nodes: list[Node], log_odds: np.ndarray) -> list[bool]:
    """The likeliest choice of kept nodes in which no dropped node has a kept descendant."""
    gain = log_odds.tolist()
    for i in range(len(nodes) - 1, 0, -1):
        gain[nodes[i].parent] += max(0.0, gain[i])
    kept = [gain[0] > 0]
    for i in range(1, len(nodes)):
        kept.append(kept[nodes[i].parent] and gain[i] > 0)
    return kept


@dataclass
class PageModel:
    """What tags and names mean, and the trees over node features."""

    meaning: dict[str, float]
    trees: BoostedTrees

    def main_texts(self, pages: list[str | None]) -> list[str]:
        """The main text of each page: kept blocks in page order, an empty line between them."""
        parsed = [parse(page or "") for page in pages]
        texts = self._chosen_texts(parsed, self.meaning)
        # Names can mislead, as for an article in a "message": a page left without text is judged by tags and structure alone.
        unnamed = [i for i, text in enumerate(texts) if not text and len(parsed[i]) > 1]
        tags = {name: odds for name, odds in self.meaning.items() if name.startswith("<")}
        for i, text in zip(unnamed, self._chosen_texts([parsed[i] for i in unnamed], tags)):
            texts[i] = text
        return texts

    def _chosen_texts(self, parsed: list[list[Node]], meaning: dict[str, float]) -> list[str]:
        if not parsed:
            return []
        features = [node_features(nodes, meaning) for nodes in parsed]
        odds = np.split(self.trees.log_odds(np.vstack(features)), np.cumsum([len(f) for f in features])[:-1])
        return [
            "\n\n".join(node.text for node, keep in zip(nodes, consistent_choice(nodes, own)) if keep and node.text)
            for nodes, own in zip(parsed, odds)
        ]


def _labels(nodes: list[Node]) -> np.ndarray:
    """1 for text marked as article text, and for elements that hold such text."""
    mark, label = [0] * len(nodes), np.zeros(len(nodes))
    for i, node in enumerate(nodes):
        mark[i] = int(node.attributes.get(KEEP, mark[node.parent] if i else 1))
    for i in range(len(nodes) - 1, -1, -1):
        if not nodes[i].tag:
            label[i] = mark[i]
        if i and label[i]:
            label[nodes[i].parent] = 1
    return label


@cache
def fit_page_model(pages: int = TRAINING_PAGES, seed: int = 5) -> PageModel:
    """Learn from ``pages`` made-up layouts; the same arguments give the same model."""
    maker = PageMaker(seed)
    parsed = [parse(maker.page()) for _ in range(pages)]
    labels = [_labels(nodes) for nodes in parsed]
    counts: dict[str, list[int]] = defaultdict(lambda: [0, 0])
    for nodes, label in zip(parsed, labels):
        for node, y in zip(nodes, label):
            for name in {*node.names, f"<{node.tag}>"} if node.tag else ():
                counts[name][int(y)] += 1
    meaning = {name: log((yes + 1) / (no + 1)) for name, (no, yes) in counts.items()}
    rows = np.vstack([node_features(nodes, meaning) for nodes in parsed])
    return PageModel(meaning, fit_boosted_trees(rows, np.concatenate(labels)))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Per page of (page_id, url, html): ``text`` and its length in code points, ``n_chars``."""
    model = fit_page_model()

    @F.pandas_udf("string")
    def texts(pages: pd.Series) -> pd.Series:
        portions = [pages[k : k + PAGES_AT_ONCE].tolist() for k in range(0, len(pages), PAGES_AT_ONCE)]
        return pd.Series([text for portion in portions for text in model.main_texts(portion)], dtype=object)

    extracted = pages.select("page_id", "url", texts("html").alias("text"))
    return extracted.withColumn("n_chars", F.char_length("text").cast("long"))
