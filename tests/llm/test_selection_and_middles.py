"""Quality scores, fill-in-the-middle texts and importance resampling against plain versions, odd rows included."""

import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from curelens.llm import fill_in_middle, importance, jobs, quality, run_checksums
from tests.llm.test_text_operators import ODD, documents

UNIT = re.compile("[A-Za-z]+|[^A-Za-z]")
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
PIECES = ["a", "B", "é", "日", "😀", " ", ".", "\n", "9", "_", "abc" * 50, "x" * 300]


def made_up_text(rng):
    return "".join(rng.choice(PIECES) for _ in range(rng.choice([0, 1, 5, 60])))


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def features(text, longest=2):
    found = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(found), [zlib.crc32(" ".join(found[i:i + n]).encode()) for n in range(1, longest + 1) for i in range(len(found) - n + 1)]


@pytest.mark.parametrize("rows", [ODD, []], ids=["odd", "empty"])
def test_odd_and_empty_tables(spark, rows):
    docs = documents(spark, rows)
    labels = spark.createDataFrame([(2, 0, None), (3, 1, 5), (4, 1, 6), (4, None, 6), (99, 1, 7)], "doc_id long, quality int, figures int")
    found = quality.all_figures(docs)
    for model in (quality.train(found, labels), quality.train(found, labels.limit(0))):
        scores = [r.score for r in quality.score(found, model).collect()]
        assert len(scores) == len(rows) and all(0 <= x <= 1 for x in scores)
    made = fill_in_middle.fill_in_middle(docs).withColumn("own", fill_in_middle.restored(F.col("output"), F.col("form")))
    assert sorted(r.own for r in made.collect()) == sorted(text or "" for _, text, *_ in rows)
    for target in (docs, docs.limit(0)):
        drawn = importance.resample(docs, target, percent=50, least_words=1).collect()
        able = sum(features(text)[0] > 0 for _, text, *_ in rows)
        assert len(drawn) == len(rows) and sorted(r.rank for r in drawn if r.rank) == list(range(1, able // 2 + 1))


def test_quality_of_held_out_documents(spark, sf001):
    found = jobs.quality_scores(spark, sf001).filter("held_out")
    both = found.join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").select("predicted", "quality", "score").toPandas()
    assert len(both) > 40 and (both.predicted == both.quality).mean() > 0.95


def test_isotonic_curve_is_the_closest_rising_one():
    rng = np.random.default_rng(0)
    for _ in range(50):
        n, share = rng.integers(1, 9, 12), rng.random(12)
        at, curve = quality.isotonic(np.arange(12.0), n, n * share)
        best = [max(min(np.average(share[i:j + 1], weights=n[i:j + 1]) for j in range(k, 12)) for i in range(k + 1)) for k in range(12)]
        assert np.allclose(sorted(set(np.round(best, 9))), curve) and (np.diff(at) > 0).all()


def test_cuts_fall_after_whole_units(monkeypatch):
    monkeypatch.setattr(fill_in_middle, "BLOCK_BYTES", 16)
    rng = random.Random(0)
    for _ in range(1000):
        text = made_up_text(rng)
        units, tree = UNIT.findall(text), fill_in_middle.UnitTree(text.encode())
        assert (tree.units, tree.characters) == (len(units), len(text))
        for count in (0, rng.randrange(len(units) + 1), len(units)):
            before = "".join(units[:count])
            assert tree.place(count) == (len(before.encode()), len(before))


def test_texts_with_their_middle_last(spark, sf001):
    found = {r.doc_id: tuple(r) for r in jobs.fill_in_middle_texts(spark, sf001).collect()}
    for doc_id, text in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect():
        text, drawn = text or "", digest(f"1:{doc_id}")
        units, draws = UNIT.findall(text), [int(drawn[i:i + 8], 16) for i in range(0, 32, 8)]
        a, b = sorted(draw % (len(units) + 1) for draw in draws[:2])
        prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
        expected = ("psm", len(prefix), len(middle)), f"<P>{prefix}<S>{suffix}<M>{middle}"
        if draws[3] % 100 < 20:
            expected = ("spm", len(prefix), len(middle)), f"<S>{suffix}<P>{prefix}<M>{middle}"
        if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 90:
            expected = ("plain", None, None), text
        assert found[doc_id] == (doc_id, len(units), *expected[0], digest(expected[1]), digest(text))


def test_text_with_a_mark_stays_plain():
    assert fill_in_middle.transformed("a <M> b", [1, 2, 0, 99]) == (7, "plain", None, None, "a <M> b")


@pytest.mark.parametrize("piece", [1 << 18, 40])
def test_checksums_of_word_runs(monkeypatch, piece):
    monkeypatch.setattr(run_checksums, "PIECE_BYTES", piece)  # 40: most texts are read in pieces
    rng = random.Random(piece)
    for longest in (1, 2, 3):
        for _ in range(150):
            texts = [made_up_text(rng) for _ in range(rng.randrange(1, 6))]
            found = [[0, []] for _ in texts]
            for words, runs in run_checksums.word_runs([text.encode() for text in texts], longest):
                for number, count in enumerate(words.tolist()):
                    found[number][0] += count
                for number, checksum in zip(runs.text.tolist(), runs.checksum.tolist()):
                    found[number][1].append(checksum)
            assert [(n, sorted(x)) for n, x in found] == [(n, sorted(x)) for n, x in (features(text, longest) for text in texts)]


def test_sample_like_the_benchmark(spark, sf001):
    docs = {r.doc_id: features(r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    target = [x % 10_000 for r in spark.read.parquet(f"{sf001}/benchmark.parquet").collect() for x in features(r.text)[1]]
    s, t = np.zeros(10_000), np.bincount(target, minlength=10_000).astype(float)
    for _, found in docs.values():
        np.add.at(s, np.array(found, int) % 10_000, 1)
    gain = [math.floor(1000 * math.log((b + 1) * (s.sum() + 10_000) / ((a + 1) * (t.sum() + 10_000)))) for a, b in zip(s, t)]
    rows = []
    for doc_id, (_, found) in docs.items():
        weight = sum(gain[x % 10_000] for x in found) // max(len(found), 1)
        drawn = int(digest(f"7:{doc_id}")[:8], 16)
        rows.append((doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2**32)))))
    able = sorted((row for row in rows if docs[row[0]][0] >= 20), key=lambda row: (-row[3], row[0]))
    rank = {row[0]: i + 1 for i, row in enumerate(able[:25 * len(able) // 100])}
    assert sorted(map(tuple, jobs.benchmark_like_sample(spark, sf001).collect())) == sorted((*row, rank.get(row[0])) for row in rows)
