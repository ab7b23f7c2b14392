"""Document quality from a linear-chain conditional random field over lines.

Every line is labelled good or bad.  A line's own measurements and those of the
lines before and after it speak for a label, and so does the neighbour's label;
forward and backward sums give each line's probability of being good in its
context.  A document's quality is the mean of these, weighted by line length.

Measurements are taken for a whole batch of texts at once from its bytes.  Only
the text is looked at.  A NULL, empty or blank text has a single empty line.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NEWLINE = 10
NEWTON_STEPS = 50
# Texts are scored in portions of about this size, so a task's memory is bounded by this or its longest text.
PORTION_BYTES = 2_000_000
STRETCH_LINES = 512
FADING_LINES = 64
# Slope and shift of a score that is close to 1 whatever the lines look like.
EQUALLY_GOOD = (0.0, 10.0)


def _byte_class(members: str) -> np.ndarray:
    table = np.zeros(256, np.int8)
    table[list(members.encode())] = 1
    return table


CLASSES = np.stack(
    [
        _byte_class("ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
        _byte_class("0123456789"),
        _byte_class("#*$%&<>{}[]\\^~_=+@"),
        _byte_class("|"),
        _byte_class("!?"),
        _byte_class(".,;:'\"()-"),
        _byte_class(" \t\r\x0b\f"),
    ]
)
N_MEASURES = len(CLASSES) + 4


def portions(texts: list[bytes | None]) -> Iterator[list[bytes | None]]:
    """``texts`` in order, about ``PORTION_BYTES`` at a time."""
    portion = np.cumsum([len(t or b"") for t in texts]) // PORTION_BYTES
    edges = [0, *(np.flatnonzero(np.diff(portion)) + 1), len(texts)]
    for start, end in zip(edges, edges[1:]):
        yield texts[start:end]


def measure_lines(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, Iterator[np.ndarray]]:
    """Bytes per line, each text's first line, and the measurements of all lines, one kind after another.

    Shares of byte classes, line length, mean word length, the share of words
    equal to the word before in the same text, and whether the line occurred earlier in the text.
    """
    joined = b"\n".join((t or b"") for t in texts) + b"\n"
    data = np.frombuffer(joined, np.uint8)
    ends = np.flatnonzero(data == NEWLINE)
    lengths = np.diff(ends, prepend=-1) - 1
    text_ends = np.cumsum([len(t or b"") + 1 for t in texts]) - 1
    first = np.concatenate([[0], np.searchsorted(ends, text_ends)[:-1] + 1]).astype(np.int64)
    return lengths, first, _measurements(joined, data, ends, lengths, text_ends, first)


def _measurements(
    joined: bytes, data: np.ndarray, ends: np.ndarray, lengths: np.ndarray, text_ends: np.ndarray, first: np.ndarray
) -> Iterator[np.ndarray]:
    starts, size = ends - lengths, np.maximum(lengths, 1)
    for table in CLASSES:
        share = np.add.reduceat(table[data], starts, dtype=np.int64) / size
        yield share
    yield np.log1p(lengths) / 5

    blank = (CLASSES[-1][data] == 1) | (data == NEWLINE)
    word_ends = np.flatnonzero(blank[1:] & ~blank[:-1]) + 1
    word_starts = np.flatnonzero(~blank & np.concatenate([[True], blank[:-1]]))
    words = np.bincount(np.searchsorted(ends, word_starts), minlength=len(starts))
    # The last byte class is white space.
    yield (lengths * (1 - share)) / np.maximum(words, 1) / 10
    # A word is compared with the one before in its text by length and byte sum weighted by position.
    # The sums may wrap around; differences between them stay exact.
    weighted = np.concatenate([[0], np.cumsum(data.astype(np.int64) * np.arange(1, len(data) + 1))])
    plain = np.concatenate([[0], np.cumsum(data, dtype=np.int64)])
    length, total = word_ends - word_starts, plain[word_ends] - plain[word_starts]
    moment = (weighted[word_ends] - weighted[word_starts]) - total * word_starts
    del weighted, plain
    again = (length[1:] == length[:-1]) & (total[1:] == total[:-1]) & (moment[1:] == moment[:-1])
    word_text = np.searchsorted(text_ends, word_starts)
    again &= word_text[1:] == word_text[:-1]
    repeats = np.bincount(np.searchsorted(ends, word_starts[1:][again]), minlength=len(starts))
    yield repeats / np.maximum(words, 1)

    owner = np.searchsorted(first, np.arange(len(starts)), side="right") - 1
    keys = pd.DataFrame({"text": owner, "line": joined[:-1].split(b"\n")})
    yield (keys.duplicated() & (words > 0)).to_numpy(float)


def _neighbours(values: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A measurement of the line before and of the line after; a text's outer lines stand in for missing ones."""
    last = np.append(first[1:], len(values)) - 1
    before, after = np.roll(values, 1), np.roll(values, -1)
    before[first], after[last] = values[first], values[last]
    return before, after


def line_features(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features per line (its measurements, both neighbours' and a constant), bytes per line, each text's first line."""
    lengths, first, measurements = measure_lines(texts)
    own = list(measurements)
    before, after = zip(*(_neighbours(values, first) for values in own))
    return np.column_stack([*own, *before, *after, np.ones(len(lengths))]), lengths, first


def line_evidence(texts: list[bytes | None], weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The weighted sum of each line's features, bytes per line, and each text's first line.

    Measurements are added up one kind at a time, so that even a text of very
    many short lines needs only a few numbers per line.
    """
    lengths, first, measurements = measure_lines(texts)
    evidence = np.full(len(lengths), weights[-1])
    for k, own in enumerate(measurements):
        before, after = _neighbours(own, first)
        evidence += weights[k] * own + weights[N_MEASURES + k] * before + weights[2 * N_MEASURES + k] * after
    return evidence, lengths, first


@dataclass
class LineModel:
    """Weights of the good label per feature, and of two neighbouring lines agreeing."""

    weights: np.ndarray
    agreement: float
    scale: tuple[float, float] = (1.0, 0.0)


def good_probabilities(evidence: np.ndarray, first: np.ndarray, agreement: float) -> np.ndarray:
    """Each line's probability of being good, by forward and backward sums over its text.

    ``evidence`` is the log-odds a line's features give.  In a chain of two
    labels the messages are log-odds too.
    """
    forward = _messages(evidence, first, agreement)
    # Read from the end, each text's last line comes first.
    last = np.append(first[1:], len(evidence)) - 1
    backward = _messages(evidence[::-1], len(evidence) - 1 - last[::-1], agreement)[::-1]
    return 1 / (1 + np.exp(-np.clip(forward + backward + evidence, -500, 500)))


def _messages(evidence: np.ndarray, first: np.ndarray, agreement: float) -> np.ndarray:
    """What the lines before a line say about its label.

    All texts advance together, longest first, so a step handles the k-th line
    of every text that has one.  Long texts are cut into stretches that advance
    together as well.  A stretch starts ``FADING_LINES`` early: with an agreement
    of at most 1, each line at least halves what earlier ones say, so that nothing is
    left of what came before those.
    """
    after = np.append(first[1:], len(evidence))
    stretches = -(-(after - first) // STRETCH_LINES)
    text = np.repeat(np.arange(len(first)), stretches)
    number = np.arange(len(text)) - np.repeat(np.cumsum(stretches) - stretches, stretches)
    begin = first[text] + number * STRETCH_LINES
    early = np.maximum(begin - FADING_LINES, first[text])
    steps = np.minimum(begin + STRETCH_LINES, after[text]) - early
    order = np.argsort(-steps, kind="stable")
    begin, early, steps = begin[order], early[order], steps[order]
    messages, odds = np.zeros(len(evidence)), np.zeros(len(early))
    for step in range(1, int(steps[0])):
        active = np.searchsorted(-steps, -step, side="left")
        at = early[:active] + step
        heard = odds[:active] + evidence[at - 1]
        odds = np.logaddexp(heard + agreement, 0) - np.logaddexp(heard, agreement)
        own = at >= begin[:active]
        messages[at[own]] = odds[own]
    return messages


def document_means(probabilities: np.ndarray, lengths: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Mean line probability per text, weighted by line length; blank lines hardly count."""
    weight = lengths + 1e-3
    return np.add.reduceat(probabilities * weight, first) / np.add.reduceat(weight, first)


def fit_line_model(texts: list[bytes | None], good: np.ndarray) -> LineModel:
    """Learn line labels from document labels.

    Lines start with their document's label.  A bad document often holds good
    lines as well, so after a first fit a line of a bad document that looks
    clean is relabelled good, and the model is fitted again.  The weights
    follow the chain's pseudo-likelihood: each line given its neighbours'
    labels.  A last step fits the curve from a document's mean to its label.
    """
    features, lengths, first = line_features(texts)
    owner = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(lengths))))
    label = np.asarray(good, float)[owner]
    weight = (lengths + 1.0) / np.bincount(owner, lengths + 1.0)[owner]
    balance = np.where(np.asarray(good)[owner] > 0.5, 1 / max(1, np.sum(good)), 1 / max(1, np.sum(1 - good)))
    weight = weight * balance / 2
    starts, ends = np.zeros(len(lengths), bool), np.zeros(len(lengths), bool)
    starts[first] = True
    ends[np.append(first[1:], len(lengths)) - 1] = True
    weights, agreement = np.zeros(features.shape[1]), 0.0
    for _ in range(2):
        side = 2 * label - 1
        neighbours = np.where(starts, 0, np.roll(side, 1)) + np.where(ends, 0, np.roll(side, -1))
        design = np.column_stack([features, neighbours])
        theta = _fit_logistic(design, label, weight)
        # How neighbours agree must not drown what a line itself shows.
        weights, agreement = theta[:-1], float(np.clip(theta[-1], 0, 1))
        looks = good_probabilities(features @ weights, first, agreement)
        label = np.where(np.asarray(good)[owner] > 0.5, 1.0, (looks > 0.5).astype(float))
    means = document_means(good_probabilities(features @ weights, first, agreement), lengths, first)
    curve = _fit_logistic(np.column_stack([means, np.ones(len(means))]), np.asarray(good, float), np.full(len(means), 1 / len(means)))
    return LineModel(weights, agreement, (float(curve[0]), float(curve[1])))


def _fit_logistic(design: np.ndarray, label: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Weighted logistic regression with a light ridge, by Newton steps that stop when they no longer move."""
    theta = np.zeros(design.shape[1])
    ridge = 1e-6 * np.eye(len(theta))
    for _ in range(NEWTON_STEPS):
        p = 1 / (1 + np.exp(-np.clip(design @ theta, -30, 30)))
        gradient = design.T @ (weight * (label - p)) - ridge @ theta
        curvature = (design * (weight * p * (1 - p))[:, None]).T @ design + ridge
        move = np.linalg.solve(curvature, gradient)
        theta += move * min(1.0, 5 / max(np.abs(move).max(), 1e-12))
        if np.abs(move).max() < 1e-6:
            break
    return theta


def quality_score(text: Column, model: LineModel) -> Column:
    """Quality between 0 and 1 of a text column."""

    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        if not len(texts):
            return pd.Series(dtype="float64")
        means = []
        for portion in portions(texts.tolist()):
            evidence, lengths, first = line_evidence(portion, model.weights)
            means.append(document_means(good_probabilities(evidence, first, model.agreement), lengths, first))
        slope, shift = model.scale
        return pd.Series(1 / (1 + np.exp(-np.clip(slope * np.concatenate(means) + shift, -500, 500))))

    return scores(text.cast("binary"))


def held_out(doc_id: Column) -> Column:
    """Documents kept apart from learning: a quarter, by the CRC-32 of their id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def train(documents: DataFrame, labels: DataFrame, sample: int = 3000, longest: int = 50_000) -> LineModel:
    """Fit on at most ``sample`` labelled documents of each label, chosen by a hash of their id.

    Those of over ``longest`` bytes are left out, which bounds what the fit
    holds in memory.  Held-out documents are never among them.  Without documents of both labels
    there is nothing to tell texts apart by, and the model scores every text
    close to 1, so that no filter on the score drops any.
    """
    usable = labels.filter(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    order = F.xxhash64("doc_id")
    chosen = [usable.filter(F.col("quality") == q).orderBy(order, "doc_id").limit(sample) for q in (0, 1)]
    picked = chosen[0].unionByName(chosen[1]).select("doc_id", "quality")
    rows = documents.select("doc_id", F.col("text").cast("binary").alias("text")).join(F.broadcast(picked), "doc_id")
    known = rows.filter(F.coalesce(F.octet_length("text"), F.lit(0)) <= longest).toPandas()
    if known.quality.nunique() < 2:
        return LineModel(np.zeros(3 * N_MEASURES + 1), 0.0, EQUALLY_GOOD)
    return fit_line_model(known.text.tolist(), known.quality.to_numpy(float))
