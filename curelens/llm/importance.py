"""Choosing documents that resemble a target text, by importance resampling.

Documents and target are compared by hashed runs of words.  A document's weight is the mean
log-ratio of how common its runs are in the target and in the corpus.  Adding Gumbel noise to
the weights and taking the highest sums draws without replacement, in proportion to them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
from pyspark.sql import DataFrame, Window, functions as F

from curelens.llm.components import stored
from curelens.llm.rows import map_rows
from curelens.llm.run_checksums import word_runs

BYTES_AT_ONCE = 1 << 20
#: Weights and noise are whole thousandths, which makes ties and sums exact.
SCALE = 1000
WEIGHED = "doc_id bigint, n_words bigint, n_features bigint, weight bigint, score bigint"


def _batches(values: Iterator[tuple]) -> Iterator[list[tuple]]:
    """Rows with their text as UTF-8 in last place, in groups of about ``BYTES_AT_ONCE``."""
    held, size = [], 0
    for *keys, text in values:
        data = (text or "").encode("utf-8", "surrogatepass")
        held.append((*keys, data))
        size += len(data)
        if size > BYTES_AT_ONCE:
            yield held
            held, size = [], 0
    if held:
        yield held


def feature_counts(texts: DataFrame, buckets: int = 10_000, longest: int = 2) -> np.ndarray:
    """How many features of all texts fall into each bucket; one number for each is collected."""
    def rows(values: Iterator[tuple]) -> Iterator[tuple]:
        total = np.zeros(buckets, np.int64)
        for held in _batches(values):
            for _, runs in word_runs([data for data, in held], longest):
                total += np.bincount(runs.checksum % buckets, minlength=buckets)
        for bucket in np.flatnonzero(total).tolist():
            yield bucket, int(total[bucket])

    found = map_rows(texts.select("text"), rows, "bucket int, n bigint").groupBy("bucket").agg(F.sum("n")).collect()
    counts = np.zeros(buckets, np.int64)
    for bucket, n in found:
        counts[bucket] = n
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What a feature of each bucket adds to a weight; one is added to every count."""
    corpus_size, target_size = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    return np.array([math.floor(SCALE * math.log((t + 1) * corpus_size / ((s + 1) * target_size)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def noise(doc_id: int | None, seed: int) -> int:
    """Gumbel noise that depends on the seed and the id alone."""
    drawn = int(sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-SCALE * math.log(-math.log((drawn + 0.5) / 2**32)))


def weigh(documents: DataFrame, gain: np.ndarray, longest: int = 2, seed: int = 7) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features``, ``weight`` and ``score`` (weight and noise) of every row."""
    def rows(values: Iterator[tuple]) -> Iterator[tuple]:
        for held in _batches(values):
            words, features, total = (np.zeros(len(held), np.int64) for _ in range(3))
            for new, runs in word_runs([data for _, data in held], longest):
                words += new
                features += np.bincount(runs.text, minlength=len(held))
                np.add.at(total, runs.text, gain[runs.checksum % len(gain)])
            weights = total // np.maximum(features, 1)
            for (doc_id, _), n_words, n_features, weight in zip(held, words.tolist(), features.tolist(), weights.tolist()):
                yield doc_id, n_words, n_features, weight, weight + noise(doc_id, seed)

    return map_rows(documents.select("doc_id", "text"), rows, WEIGHED)


def resample(documents: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, buckets: int = 10_000,
             longest: int = 2, seed: int = 7) -> DataFrame:
    """Draw ``percent`` of the documents of ``least_words`` or more, those like ``target`` likelier.

    Features are all runs of 1 to ``longest`` words.  Returns the columns of :func:`weigh` and
    ``rank``: 1 for the highest score, ties to the smaller ``doc_id``, null if not drawn.  Null
    and empty texts have no features and weight 0.  Rows that repeat an id are drawn one by one; a
    null id comes before others of its score.  An empty target makes common features count less.
    """
    corpus = feature_counts(documents, buckets, longest)
    weighed = stored(weigh(documents, gains(corpus, feature_counts(target, buckets, longest)), longest, seed), "weighed")
    long_enough = weighed.filter(F.col("n_words") >= least_words)
    # Weights and noise are bounded, so there are some ten thousand different scores however many documents.
    scores = long_enough.groupBy("score").agg(F.count("*").alias("n"))
    above = F.sum("n").over(Window.orderBy(F.desc("score")))
    draws = long_enough.count() * percent // 100
    places = stored(scores.select(F.col("score").alias("at"), (above - F.col("n")).alias("above")), "places")
    near = F.broadcast(places.filter(F.col("above") < draws))
    placed = weighed.join(near, (F.col("n_words") >= least_words) & (F.col("score") == F.col("at")), "left")
    place = F.col("above") + F.row_number().over(Window.partitionBy("score").orderBy("doc_id"))
    first = placed.filter("above is not null").select(*weighed.columns, place.alias("rank"))
    first = first.withColumn("rank", F.when(F.col("rank") <= draws, F.col("rank")))
    return first.union(placed.filter("above is null").select(*weighed.columns, F.lit(None).cast("long")))
