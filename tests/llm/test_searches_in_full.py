"""Cases in which text, records, names or targets are easily lost."""

import os
import random
import resource
import time

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from curelens.llm import benchmark_overlap, block_labeller, html_blocks, language, mixing, personal_data, token_records
from curelens.session import fresh_path


@pytest.mark.parametrize("html, texts", [  # all made up
    ('<p class="a"">Hello</p><p class="b">World</p>', ["Hello", "World"]), ("<p title=don't>Hi</p><p>there</p>", ["Hi", "there"]),
    ('<p a="x>y">one</p>', ["one"]), ("<p a = 'b>c' d>two</p>", ["two"]), ('<a href=x"y>three</a>', ["three"]), ('<p =">x">y</p>', ['x">y']),
    ("a<br/>b<img src=/c/d/>e", ["a be"]), ('<p a="never closed> text', ["text"]), ("<table><tr><td>a<table><tr><td>b</table><td>c</table>", ["a", "b", "c"])])
def test_attributes_as_browsers_read_them(html, texts):
    assert [block.text for block in html_blocks.blocks(html)] == texts


def test_nested_lists_stay_inside_their_list():
    page = ("<ol class=comment-list><li class=comment><p>first</p><ul><li>a<li>b<ul><li>c</ul></ul><p>more</p></li><li class=comment>second</ol><p>after")
    found = {block.text: [name for name, _ in block.path] for block in html_blocks.blocks(page)}
    assert found == {"first": ["ol", "li", "p"], "a": ["ol", "li", "ul", "li"], "b": ["ol", "li", "ul", "li"], "c": ["ol", "li", "ul", "li"],
                     "more": ["ol", "li", "p"], "second": ["ol", "li"], "after": ["p"]}


def test_long_pages_take_little_memory():
    model = block_labeller.trained()
    table = "<table>" + "".join(f"<tr><td>row {i} of a table</td></tr>" for i in range(30_000)) + "</table>"
    before = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
    texts = block_labeller.main_texts(model, [table, *["<article><p>Some words about the weather of today.</p></article>"] * 63, ""])
    assert len(texts) == 65 and texts[1] == texts[63] and texts[64] == ""
    assert resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before < 300_000


def sellers(item, text):
    """The fewest edits between the item and any part of the text."""
    cost = [0] * (len(text) + 1)
    for x in item:
        row = [cost[0] + 1]
        for j, y in enumerate(text):
            row.append(min(cost[j] + (x != y), cost[j + 1] + 1, row[-1] + 1))
        cost = row
    return min(cost)


def plain(text):
    return " ".join("".join(c.lower() if c.isalnum() else " " for c in text or "").split())


@pytest.mark.parametrize("at_once", [1 << 20, 60])
def test_passages_match_brute_force(spark, monkeypatch, at_once):
    monkeypatch.setattr(benchmark_overlap, "ITEM_CHARS_AT_ONCE", at_once)  # 60: many groups of items
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcde") for _ in range(rng.randrange(1, 6)))
    items = [(i, " ".join(word() for _ in range(rng.choice([1, 1, 2, 4, 9, 12, 20])))) for i in range(40)]
    items += [(40, None), (41, ""), (42, "?!"), (43, "Ab."), (43, "Ab."), (44, "x")]
    docs = [(100, None), (101, ""), (102, "ab"), (103, "an X, here"), (103, "an X, here")]
    for i in range(30):
        _, text = items[rng.randrange(40)]
        chars = list(text)
        for _ in range(rng.randrange(0, 5)):  # deliberately damaged copies
            chars[rng.randrange(len(chars))] = rng.choice(["", "q", "ab"])
        docs.append((i, " ".join(word() for _ in range(12)) + "; " + "".join(chars).upper() + "! " + " ".join(word() for _ in range(12))))
    expected = set()
    for doc_id, text in docs:
        for item_id, item in items:
            own, whole = plain(item), plain(text)
            most = min(int(0.1 * len(own)), (len(own) - 8) // 8)
            if own and (f" {own} " in f" {whole} " if len(own) < 32 else sellers(own, whole) <= most):
                expected.add((doc_id, item_id))
    frames = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    found = benchmark_overlap.find_passages(*frames).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected and len(expected) > 40
    texts, wanted = dict(docs), dict(items)
    for r in found:  # a passage may take in the spaces around it
        own = plain(wanted[r.item_id])
        assert sellers(own, f" {plain(texts[r.doc_id][r.start:r.end])} ") <= r.edits <= len(own) // 10


@pytest.mark.parametrize("text, value", [  # all made up
    ("apiKey=ab12cd34ef", "ab12cd34ef"), ("api-key: ab12cd34ef", "ab12cd34ef"), ("accessToken: ab12cd34ef", "ab12cd34ef"),
    ("clientSecret = s3cr3t-thing", "s3cr3t-thing"), ("userPassword=hunter-two", "hunter-two"), ("The password: swordfish.", "swordfish"),
    ("The secret: patience and practice", None), ("Password: Your password must be long", None), ("mytoken: ab12cd34ef", None)])
def test_secrets_in_settings_and_prose(text, value):
    assert [text[a:b] for a, b in personal_data.find(text)["account"]] == ([value] if value else [])


def test_columns_of_any_name_can_be_mixed(spark):
    rows = [(i, "some words here", "ab"[i % 3 == 0], 5, 6, 7, 8, 9) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies int, mix_copy int, block int, mix_source int, `a.b` int")
    mixed = mixing.mix(docs, mixing.mix_plan(docs, most_repeats=1.0))
    assert sorted(mixed.columns) == sorted([*docs.columns, "mix_weight"])
    assert mixed.count() == 60 and mixed.where("copies = 5 and mix_copy = 0 and `a.b` = 9").count() == 60


def test_entropy_below_the_corpus_is_met_or_refused(spark):
    shares = np.array([0.7, 0.2, 0.1])
    totals = spark.createDataFrame([(float(x),) for x in shares], "share double")
    exponent = mixing.solve_exponent(totals, 0.4, None)
    weights = shares**exponent / (shares**exponent).sum()
    assert exponent > 1 and abs(-(weights * np.log(weights)).sum() - 0.4) < 1e-3
    with pytest.raises(ValueError, match="repeats"):
        mixing.solve_exponent(totals, 0.4, 1.5)
    with pytest.raises(ValueError, match="entropy"):
        mixing.solve_exponent(spark.createDataFrame([(0.5,), (0.5,)], "share double"), 0.4, None)


def test_records_are_fetched_by_offset(spark, sf0001):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs, folder = spark.read.parquet(f"{sf0001}/documents.parquet"), fresh_path(spark, "records")
    token_records.write_records(docs, folder, path, 2)
    some = docs.where("doc_id % 3 = 1").orderBy(F.rand(1)).select("doc_id", "text")
    plain = Tokenizer.from_file(path)
    expected = {r.doc_id: [*plain.encode(r.text or "", add_special_tokens=False).ids, 2] for r in some.collect()}
    assert {r.doc_id: r.ids for r in token_records.fetch_records(spark, folder, some).collect()} == expected and expected


def test_many_languages_cost_little_more():
    rng = np.random.default_rng(0)
    texts = ["".join(rng.choice(list("abcdefgh "), 3000)) for _ in range(50)]
    took = {}
    for count in (4, 99):
        model = language.LanguageModel([f"l{i:02}" for i in range(count)], np.log(rng.dirichlet(np.ones(language.BUCKETS), count + 1)).T.astype(np.float32))
        runs = []
        for _ in range(3):
            began = time.perf_counter()
            language.mixtures(model, texts)
            runs.append(time.perf_counter() - began)
        took[count] = min(runs)
    assert took[99] < 30 * took[4]
