"""Language proportions of a text, by expectation-maximisation over n-gram likelihoods."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import regex
from pyspark.sql import DataFrame, functions as F

from curelens.llm.grams import BASE, code_points
from curelens.llm.rows import map_rows

BUCKET_BITS = 14
BUCKETS = 1 << BUCKET_BITS
#: N-grams that are scored together; a stretch of text is taken to be in one language.
STRETCH = 32
CHARS_AT_ONCE = 1 << 20
TEXTS_AT_ONCE = 256
ROUNDS = 8
#: Log-likelihood that one more language must gain, for each doubling of the text.
PENALTY = 6.0
#: Log-likelihood that shows a text to hold something in no learned language.  An unknown trigram
#: adds two or three; neighbours overlap, so one odd word is no proof.
PROOF = 20.0
LETTER = regex.compile(r"\p{L}")
UNDETERMINED = "und"


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(sys.maxunicode + 1)), bool)


def gram_buckets(text: str) -> Iterator[np.ndarray]:
    """Hashed letter trigrams of the whole text; what lies between words counts as one space."""
    for first in range(0, len(text), CHARS_AT_ONCE):
        codes = code_points(text[first:first + CHARS_AT_ONCE].lower())
        letter = _letters()[codes]
        codes = np.where(letter, codes, 32).astype(np.uint64)
        codes = codes[letter | np.concatenate(([True], letter[:-1]))]
        if len(codes) > 2:
            hashes = (codes[:-2] * BASE + codes[1:-1]) * BASE + codes[2:]
            yield ((hashes * BASE) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


@dataclass
class LanguageModel:
    """Log-probabilities of the trigram buckets, one column for each language in order of
    name and a last one, in which all buckets are equally likely, for text in none of them."""

    languages: list[str]
    scores: np.ndarray


def train(documents: DataFrame, texts_per_language: int = 2000, language: str = "lang") -> LanguageModel:
    """Learn from labelled documents.

    For each language about ``texts_per_language`` whole texts are taken, chosen by a hash
    of ``doc_id``; that bounds the work, however many rows are labelled.  Rows with a null
    text or label teach nothing.  Without any labelled text the model knows no language.
    """
    labelled = documents.filter(F.col(language).isNotNull() & F.col("text").isNotNull())
    counts = {row[language]: row["count"] for row in labelled.groupBy(language).count().collect()}
    if not counts:
        return LanguageModel([], np.zeros((BUCKETS, 1), np.float32))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, texts_per_language / n)])
    sample = labelled.filter(place < F.element_at(share, F.col(language))).select(language, "text")

    def count(rows: Iterator[tuple]) -> Iterator[tuple]:
        totals: dict[str, np.ndarray] = {}
        for name, text in rows:
            total = totals.setdefault(name, np.zeros(BUCKETS, np.int64))
            for buckets in gram_buckets(text):
                total += np.bincount(buckets, minlength=BUCKETS)
        for name, total in totals.items():
            for bucket in np.flatnonzero(total).tolist():
                yield name, bucket, int(total[bucket])

    found = map_rows(sample, count, "language string, bucket int, n bigint").groupBy("language", "bucket").agg(F.sum("n").alias("n"))
    table = found.toPandas()
    names = sorted(counts)
    grams = np.full((len(names), BUCKETS), 0.5)
    np.add.at(grams, (table["language"].map(names.index).to_numpy(int), table["bucket"].to_numpy(int)), table["n"].to_numpy(float))
    grams = np.vstack([grams / grams.sum(axis=1, keepdims=True), np.full((1, BUCKETS), 1 / BUCKETS)])
    return LanguageModel(names, np.ascontiguousarray(np.log(grams).T, np.float32))


def _stretch_scores(model: LanguageModel, text: str) -> np.ndarray:
    """The log-likelihood of each stretch of the text in each language."""
    parts = [np.add.reduceat(model.scores[buckets], np.arange(0, len(buckets), STRETCH), axis=0)
             for buckets in gram_buckets(text)]
    return np.concatenate(parts) if parts else np.zeros((1, model.scores.shape[1]), np.float32)


def _fit(scores: np.ndarray, starts: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Proportions and log-likelihood of many texts at once, over the allowed languages of each."""
    lengths = np.diff(np.append(starts, len(scores)))
    owner = np.repeat(np.arange(len(starts)), lengths)
    top = np.where(allowed[owner], scores, -np.inf).max(axis=1)
    likely = np.exp(np.maximum(scores - top[:, None], -80)) * allowed[owner]
    shares = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(ROUNDS):
        weighed = likely * shares[owner]
        weighed /= weighed.sum(axis=1, keepdims=True)
        shares = np.add.reduceat(weighed, starts, axis=0) / lengths[:, None]
    fitted = np.log(np.maximum((likely * shares[owner]).sum(axis=1), 1e-300)) + top
    return shares, np.add.reduceat(fitted, starts)


def mixtures(model: LanguageModel, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The proportions of each text's languages, one column each and the last for none of them,
    and by how much log-likelihood that last one beats all languages, in the stretches where it does.

    Every text is fitted with all languages first, then with only its 1, 2, ... strongest, until
    one more no longer raises the log-likelihood by :data:`PENALTY`.  So a text in few languages
    costs little more if many are known.
    """
    scores = [_stretch_scores(model, text) for text in texts]
    starts = np.cumsum([0, *map(len, scores[:-1])])
    sizes = np.array([len(x) for x in scores])
    flat = np.concatenate(scores).astype(np.float64)
    full, _ = _fit(flat, starts, np.ones((len(texts), flat.shape[1])))
    order = np.argsort(-full, axis=1, kind="stable")
    price = PENALTY * np.log2(1 + sizes)
    best, value, rising = np.zeros_like(full), np.full(len(texts), -np.inf), np.ones(len(texts), bool)
    for size in range(1, flat.shape[1] + 1):
        strongest = order[:, :size]
        shares, likelihood = _fit(np.take_along_axis(flat, np.repeat(strongest, sizes, axis=0), axis=1), starts, np.ones((len(texts), size)))
        rising &= likelihood - price * size > value
        if not rising.any():
            break
        value = np.where(rising, likelihood - price * size, value)
        best[rising] = 0
        best[np.flatnonzero(rising)[:, None], strongest[rising]] = shares[rising]
    foreign = (flat[:, -1] - flat[:, :-1].max(axis=1, initial=-np.inf)).clip(min=0)
    return best, np.add.reduceat(foreign, starts)


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """The main language of every document.

    Returns ``doc_id``, ``language``, ``score`` (its proportion), ``known`` (the proportion
    of all learned languages), ``foreign`` (the log-likelihood that speaks for text in none of
    them) and ``proportions``.  A text that is null or has no letter, and any text if no language
    was learned, is ``und`` with scores of 0.  Of equally strong languages the first by name wins.
    Repeated rows give repeated rows.
    """
    names = model.languages

    def predict(held: list[tuple]) -> Iterator[tuple]:
        told = [text for _, text in held if names and text and LETTER.search(text)]
        found = iter(zip(*mixtures(model, told))) if told else iter(())
        for doc_id, text in held:
            if not (names and text and LETTER.search(text)):
                yield doc_id, UNDETERMINED, 0.0, 0.0, 0.0, {}
                continue
            shares, foreign = next(found)
            own = shares[:-1].clip(0, 1)
            first = int(own.argmax())
            yield (doc_id, names[first], float(own[first]), float(min(own.sum(), 1)), float(foreign),
                   {name: float(x) for name, x in zip(names, own) if x > 0.001})

    def rows(values: Iterator[tuple]) -> Iterator[tuple]:
        held, chars = [], 0
        for value in values:
            held.append(value)
            chars += len(value[1] or "")
            if len(held) >= TEXTS_AT_ONCE or chars > CHARS_AT_ONCE:
                yield from predict(held)
                held, chars = [], 0
        yield from predict(held)

    return map_rows(documents.select("doc_id", "text"), rows,
                    "doc_id bigint, language string, score double, known double, foreign double, proportions map<string,double>")


def in_known_languages(documents: DataFrame, model: LanguageModel, least_known: float = 0.5) -> DataFrame:
    """``documents`` without those that have no letter or are mostly in no learned language.

    The latter needs :data:`PROOF`, which a few letters cannot give.  Rows without a ``doc_id``
    stay.
    """
    verdicts = identify(documents, model)
    foreign = (F.round("known", 3) < least_known) & (F.col("foreign") >= PROOF)
    rejected = verdicts.filter((F.col("language") == UNDETERMINED) | foreign)
    return documents.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti")
