"""Quality scores of texts from a few figures about how they are written.

Random Fourier features stand in for a Gaussian kernel over the figures, so that a linear model
can tell shapes apart that no single figure separates.  Its normal equations are sums over
documents: every task adds up its own, and only their total, of fixed size, is solved on the
driver.  An isotonic curve then turns the model's output into a probability.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from operator import eq

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, functions as F

from curelens.llm.components import stored
from curelens.llm.grams import code_points
from curelens.llm.rows import map_rows

CHARS_AT_ONCE = 1 << 20
#: Kinds of characters; their shares are the first figures.
LOWER, UPPER, DIGIT, OTHER_LETTER, SPACE, BREAK, STOP, JOIN, SYMBOL = range(9)
WAVES = 256
#: Width of the kernel, in standard deviations of a figure for each figure.
WIDTH = 4.0
RIDGE = 1e-2
FOLDS = 5
#: Outputs are counted in so many steps from -0.5 to 1.5 for the calibration.
STEPS = 1000
#: Waves are rounded to this step, so that sums are exact and do not depend on the order of rows.
GRID = 4096.0
ROWS_AT_ONCE = 4096


@cache
def _kinds() -> np.ndarray:
    def kind(char: str) -> int:
        if char.isspace():
            return BREAK if char == "\n" else SPACE
        if char.isalpha():
            return LOWER if char.islower() else UPPER if char.isupper() else OTHER_LETTER
        return DIGIT if char.isdigit() else STOP if char in ".!?…。" else JOIN if char in ",;:'\"-()’“”" else SYMBOL

    return np.array([kind(chr(i)) for i in range(sys.maxunicode + 1)], np.uint8)


def figures(text: str) -> list[float]:
    """What the whole text looks like, whatever it says.

    The shares of nine kinds of characters and of their most telling neighbours, the length of
    the text, its words, sentences and lines, how many words and lines are new, and how many words
    follow themselves.  Long texts are read in pieces whose counts are added up.
    """
    pairs = np.zeros((9, 9))
    words = new_words = echoes = lines = new_lines = letters_squared = 0
    for first in range(0, len(text), CHARS_AT_ONCE):
        part = text[first:first + CHARS_AT_ONCE]
        kinds = _kinds()[code_points(part)]
        pairs += np.bincount(kinds[:-1] * 9 + kinds[1:], minlength=81).reshape(9, 9)
        pairs[kinds[-1], SPACE] += 1  # as if a space followed
        found, rows = part.split(), part.split("\n")
        words, new_words = words + len(found), new_words + len(set(found))
        echoes += sum(map(eq, found, found[1:]))
        lines, new_lines = lines + len(rows), new_lines + len(set(rows))
        letters_squared += sum(len(word)**2 for word in found)
    kinds, size, many = pairs.sum(axis=1), max(len(text), 1), max(words, 1)
    length = (size - kinds[SPACE] - kinds[BREAK]) / many
    ends = kinds[STOP] + 1
    return [*(np.sqrt(kinds / size)).tolist(), np.log1p(len(text)), length, np.sqrt(max(letters_squared / many - length**2, 0)),
            np.log(many / ends), np.log(size / max(lines, 1)), new_words / many, np.sqrt(echoes / many), new_lines / max(lines, 1),
            pairs[SYMBOL, SYMBOL] / many, pairs[[SPACE, BREAK], SYMBOL].sum() / many, pairs[STOP, STOP] / ends,
            pairs[UPPER, UPPER] / many, pairs[[SPACE, BREAK], UPPER].sum() / ends, pairs[[LOWER, UPPER], SYMBOL].sum() / many]


def all_figures(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``figures`` of every row; a null text counts as empty."""
    def rows(values: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in values:
            yield doc_id, [float(x) for x in figures(text or "")]

    return map_rows(documents.select("doc_id", "text"), rows, "doc_id bigint, figures array<double>")


@dataclass
class QualityModel:
    """``weights`` of the waves, and the curve from the model's output to a probability."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    outputs: np.ndarray
    probabilities: np.ndarray

    def waves(self, found: np.ndarray) -> np.ndarray:
        """Random Fourier features of standardised figures, and a constant."""
        random = np.random.default_rng(0)
        scaled = ((found - self.mean) / self.spread).clip(-6, 6)
        ways = random.standard_normal((scaled.shape[1], WAVES)) / (WIDTH * np.sqrt(scaled.shape[1]))
        waves = np.cos(scaled @ ways + random.uniform(0, 2 * np.pi, WAVES))
        return np.hstack([np.round(waves * GRID) / GRID, np.ones((len(found), 1))])

    def probability(self, found: np.ndarray) -> np.ndarray:
        return np.interp(self.waves(found) @ self.weights, self.outputs, self.probabilities)


def _solved(sums: np.ndarray) -> np.ndarray:
    """Ridge weights from the products of all waves, the constant and the label."""
    size = len(sums) - 1
    return np.linalg.solve(sums[:size, :size] + RIDGE * max(sums[size - 1, size - 1], 1) * np.eye(size), sums[:size, size])


def isotonic(outputs: np.ndarray, rows: np.ndarray, good: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rising curve closest to the labels: neighbouring outputs are pooled while their share
    of good rows falls.  ``outputs`` are in order.  Returns the pools' mean outputs and shares."""
    pools: list[list[float]] = []
    for output, n, n_good in zip(outputs.tolist(), rows.tolist(), good.tolist()):
        pools.append([output * n, n, n_good])
        while len(pools) > 1 and pools[-2][2] * pools[-1][1] >= pools[-1][2] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    total, n, n_good = np.array(pools).T
    return total / n, n_good / n


def _batches(values: Iterator[tuple]) -> Iterator[tuple]:
    """Columns of up to ``ROWS_AT_ONCE`` rows."""
    held = []
    for value in values:
        held.append(value)
        if len(held) == ROWS_AT_ONCE:
            yield tuple(zip(*held))
            held = []
    if held:
        yield tuple(zip(*held))


def train(found: DataFrame, labels: DataFrame, label: str = "quality") -> QualityModel | None:
    """Learn from the figures of labelled documents.

    ``found`` is from :func:`all_figures`; ``labels`` has ``doc_id`` and a label of 0 or 1.  Rows
    without a label teach nothing, and a document with several labels is learned with each.
    The calibration compares every label with the output of a model that has not seen it: one is
    solved for each of ``FOLDS`` parts of the rows, from the sums without that part.  Returns None
    unless both labels occur.
    """
    marked = labels.filter(F.col(label).isin(0, 1)).select(F.col("doc_id").alias("labelled"), F.col(label).cast("int").alias("label"))
    rows = found.join(marked, F.col("doc_id") == F.col("labelled")).select(
        "figures", "label", F.pmod(F.xxhash64("doc_id"), F.lit(FOLDS)).cast("int").alias("fold"))
    rows = stored(rows, "labelled")
    n, n_good = rows.agg(F.count("*"), F.sum("label")).first()
    if not n or n_good in (0, n):
        return None
    about = rows.agg(Summarizer.metrics("mean", "std").summary(array_to_vector("figures"))).first()[0]
    # Rounded, so that the order in which tasks were added up leaves no trace.
    mean, spread = (np.array([float(f"{x:.6g}") for x in about[name]]) for name in ("mean", "std"))
    start = QualityModel(mean, np.where(spread > 1e-9, spread, 1.0), np.zeros(0), np.zeros(0), np.zeros(0))

    def products(values: Iterator[tuple]) -> Iterator[tuple]:
        sums = np.zeros((FOLDS, WAVES + 2, WAVES + 2))
        for known, label, fold in _batches(values):
            waves = np.hstack([start.waves(np.array(known)), np.array(label)[:, None]])
            for part in set(fold):
                own = waves[np.array(fold) == part]
                sums[part] += own.T @ own
        for part in range(FOLDS):
            if sums[part].any():
                yield from ((part, i, row.tolist()) for i, row in enumerate(sums[part]))

    added = map_rows(rows, products, "fold int, place int, sums array<double>").groupBy("fold", "place").agg(
        vector_to_array(Summarizer.sum(array_to_vector("sums"))))
    sums = np.zeros((FOLDS, WAVES + 2, WAVES + 2))
    for part, place, row in added.collect():
        sums[part, place] = row
    whole = sums.sum(axis=0)
    unseen = [_solved(whole - part) for part in sums]

    def outputs(values: Iterator[tuple]) -> Iterator[tuple]:
        for known, label, fold in _batches(values):
            found = (start.waves(np.array(known)) * np.array(unseen)[list(fold)]).sum(axis=1)
            yield from zip(np.round((found.clip(-0.5, 1.5) + 0.5) * STEPS / 2).astype(int).tolist(), label)

    steps = map_rows(rows, outputs, "step int, label int").groupBy("step").agg(F.count("*"), F.sum("label")).collect()
    step, n, n_good = np.array(sorted(map(tuple, steps))).T
    at, share = isotonic(step * 2 / STEPS - 0.5, n, n_good)
    # Beyond the outermost pools the curve runs on to 0 and 1, so better outputs always score higher.
    return QualityModel(start.mean, start.spread, _solved(whole), np.array([-1.0, *at, 2.0]), np.array([0.0, *share, 1.0]))


def score(found: DataFrame, model: QualityModel | None) -> DataFrame:
    """``doc_id`` and ``score``, the probability of a good text, for every row of figures.
    Without a model every score is 0.5."""
    def rows(values: Iterator[tuple]) -> Iterator[tuple]:
        for doc_ids, known in _batches(values):
            scores = model.probability(np.array(known)) if model else np.full(len(doc_ids), 0.5)
            yield from zip(doc_ids, scores.tolist())

    return map_rows(found.select("doc_id", "figures"), rows, "doc_id bigint, score double")
