"""Text operators against brute force, exact round trips and held-out accuracy, odd rows included."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from curelens.llm import (benchmark_overlap, block_labeller, checksums, html_blocks, jobs, language, line_dedup, mixing, personal_data,
                          preferences, simhash, sketch, token_records)
from curelens.llm.components import connected_components
from curelens.llm.page_layouts import Layouts
from curelens.session import fresh_path

SCHEMA = "doc_id long, text string, lang string, source string, fingerprint string, block int"
#: Made-up texts: nulls, empty and very long ones, repeated rows and ties.
ODD = [(1, None, None, None), (2, "", "en", "a"), (3, "x", "en", "a"), (3, "x", "en", "a"), (4, "Hello there my friend\n" * 3, "en", "b"),
       (5, "hello THERE my friend\nother", "en", "b"), (6, " hello there my friend \n", None, "b"), (7, "word " * 40_000, "en", None),
       (8, "日本語 é x 😀", "xx", "a"), (9, "hello there my friend", "en", "b"), (None, "no id here", "en", "a"), (10, "1234 --- 99", "en", "a")]


def documents(spark, rows=ODD):
    # The last two columns have names that operators also use.
    return spark.createDataFrame([(*row, "z", 7) for row in rows], SCHEMA)


def words(seed, count, size=400):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randrange(2, 8))) for _ in range(size)) if count else ""


@pytest.mark.parametrize("rows", [ODD, []], ids=["odd", "empty"])
def test_operators_take_odd_and_empty_tables(spark, rows):
    docs = documents(spark, rows)
    assert personal_data.find_personal_data(docs).count() == len(rows)
    assert language.identify(docs, language.train(docs)).count() == len(rows)
    assert simhash.near_duplicates(docs).count() == len(rows)
    assert sketch.fingerprints(docs).count() == len(rows)
    assert sketch.edited_copies(docs).count() == len(rows)
    assert line_dedup.kept_lines(docs, line_dedup.drop_bitmaps(docs)).count() == len(rows)
    assert benchmark_overlap.find_passages(docs, spark.createDataFrame([(1, None), (2, "")], "item_id long, text string")).count() == 0
    assert mixing.mix(docs, mixing.mix_plan(docs, most_repeats=2.0)).where("mix_copy = 0").count() == len(rows)
    assert jobs.round_trip(docs).count() == len(rows)


def test_personal_data_matches_plain_patterns():
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+){3}",
                "card": r"[0-9]([ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]"}
    valid = {"email": lambda x: True, "ip": lambda x: all(int(y) <= 255 for y in x.split(".")),
             "card": lambda x: 13 <= len(d := re.sub(r"\D", "", x)) <= 19 and personal_data._luhn(d),
             "phone": lambda x: 9 <= len(re.sub("[^0-9]", "", x)) <= 15}
    rng = random.Random(1)
    for _ in range(20_000):  # made-up fragments that collide in all ways
        text = "".join(rng.choice(["1", "12", "255", "@", ".", "+", " ", "-", "a", "b.c", "(", "é", "4111111111111111", "+49 30 1234567"])
                       for _ in range(rng.randrange(1, 12)))
        found = personal_data.find(text)
        for kind, pattern in patterns.items():
            assert found[kind] == [m.span() for m in re.finditer(pattern, text) if valid[kind](m[0])], text


def test_address_with_thousands_of_leading_zeros():
    text = "0" * 5000 + "1.2.3.4"
    assert personal_data.find(text)["ip"] == [(0, len(text))]


def test_announced_identifiers_and_links():
    text = 'account no. 12345678, token = "ab12cd34ef" at https://bob:pw1@host.example/x but token none'  # made up
    found = personal_data.find(text)
    assert [text[a:b] for a, b in found["account"]] == ["12345678", "ab12cd34ef"]
    assert [text[a:b] for a, b in found["address"]] == ["https://bob:pw1@host.example"]


@pytest.mark.parametrize("text, value", [  # all made up
    ("account_number=12345678", "12345678"), ("Customer ID: 12345678", "12345678"), ("customer_id: 12345678", "12345678"), ("account-no 12345678.", "12345678"),
    ('secret_key = "ab!cd efgh"', "ab!cd efgh"), ('{"password": "correct-horse"}', "correct-horse"), ("passwd=Pa$$word!", "Pa$$word!"),
    ("aws_secret_access_key = abcd/efgh+ij", "abcd/efgh+ij"), ("The password: swordfish.", "swordfish"), ("password hunter2024", "hunter2024"),
    ("token: eyJhbGciOi1.eyJzdWIiOi22.c2ln-bmF0_dXJl3", "eyJhbGciOi1.eyJzdWIiOi22.c2ln-bmF0_dXJl3"),
    ("password protected", None), ("a secret ingredient", None), ("customer_id: unknown", None), ("account: overdrawn", None)])
def test_forms_of_announced_identifiers(text, value):
    assert [text[a:b] for a, b in personal_data.find(text)["account"]] == ([value] if value else [])


def test_language_of_held_out_documents_and_mixtures(spark, sf001):
    found = jobs.language_identification(spark, sf001).where("held_out")
    labelled = found.join(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang"), "doc_id").where("lang is not null")
    assert labelled.where("lang = lang_pred").count() / labelled.count() > 0.97
    docs = spark.createDataFrame([(i, "the cat and the dog were in the house " * 9, "en") for i in range(9)]
                                 + [(i, "el perro y la niña comen en la cocina " * 9, "es") for i in range(9, 18)], "doc_id long, text string, lang string")
    model = language.train(docs)
    both, _ = language.mixtures(model, ["the cat and the dog were in the house " * 20 + "el perro y la niña comen en la cocina " * 20])
    assert model.languages == ["en", "es"] and 0.35 < both[0][0] < 0.65 and 0.35 < both[0][1] < 0.65


def test_text_in_four_of_six_languages():
    samples = ["".join(chr(97 + 4 * i + j % 4) * (1 + j % 3) for j in range(600)) for i in range(6)]  # each has letters of its own
    counts = [np.bincount(np.concatenate(list(language.gram_buckets(text))), minlength=language.BUCKETS) + 0.01 for text in samples]
    scores = np.log([*[x / x.sum() for x in counts], np.full(language.BUCKETS, 1 / language.BUCKETS)]).T.astype(np.float32)
    model = language.LanguageModel(list("abcdef"), np.ascontiguousarray(scores))
    (shares,), _ = language.mixtures(model, [" ".join(samples[:4])])
    assert shares[:4].min() > 0.2 and shares[4:].tolist() == [0, 0, 0]


def test_unknown_script_is_rejected_but_short_text_stays(spark):
    english = [(i, "the cat and the dog were in the house " * 9, "en") for i in range(9)]
    docs = spark.createDataFrame(english + [(20, "быстрая лиса прыгает через забор " * 40, None), (21, "да", None), (22, "123", None)], "doc_id long, text string, lang string")
    kept = {r.doc_id for r in language.in_known_languages(docs, language.train(docs)).collect()}
    assert kept == {*range(9), 21}


def test_clear_cases_are_rejected_at_any_length(spark, sf001):
    model = language.train(spark.read.parquet(f"{sf001}/documents.parquet"))
    texts = ["быстрая лиса прыгает через забор", "быстрая лиса прыгает через забор " * 12, "да", "the dog", "the people and their houses"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id for r in language.in_known_languages(docs, model).collect()} == {2, 3, 4}


def brute_fingerprint(text):
    tokens = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(tokens[i:i + 3]) for i in range(max(1, len(tokens) - 2))] if tokens else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("bucket", [256, 1])
def test_near_duplicate_groups_match_all_pairs(spark, sf0001, monkeypatch, bucket):
    monkeypatch.setattr(simhash, "PAIRED_BUCKET", bucket)  # 1: every shared block is a crowded one
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    rows = docs.collect()
    prints = np.array([brute_fingerprint(r.text) for r in rows], np.uint64)
    near, label = np.bitwise_count(prints[:, None] ^ prints) <= 2, np.array([r.doc_id for r in rows])
    while (lower := np.array([label[x].min() for x in near])).tolist() != label.tolist():
        label = lower
    found = {r.doc_id: (r.fingerprint & (2**64 - 1), r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert found == {r.doc_id: (int(p), int(c)) for r, p, c in zip(rows, prints, label)}
    assert simhash.without_near_duplicates(docs).count() == len(set(label.tolist()))


def test_components_of_a_long_chain(spark):
    edges = spark.range(60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).union(spark.createDataFrame([(100, 101), (7, 7)], "a long, b long"))
    found = {r.node: r.root for r in connected_components(edges).collect()}
    assert found == {**dict.fromkeys(range(61), 0), 100: 100, 101: 100}


def test_shared_lines_match_brute_force(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    rows, holders = docs.collect(), {}
    lower = str.maketrans(line_dedup.UPPER, line_dedup.LOWER)
    key = lambda line: line.strip(line_dedup.WHITE_SPACE).translate(lower)
    for r in rows:
        for line in (r.text or "").split("\n"):
            holders.setdefault(key(line), set()).add(r.doc_id)
    for r in jobs.repeated_line_removal(spark, sf001).collect():
        text = next(x.text for x in rows if x.doc_id == r.doc_id) or ""
        kept = [x for x in text.split("\n") if len(key(x)) < 20 or len(holders[key(x)]) < 3 or r.doc_id == max(holders[key(x)])]
        assert r.kept_sha256 == hashlib.sha256("\n".join(kept).encode()).hexdigest() and r.n_dropped == r.n_lines - len(kept)


def test_edited_passages_are_found_and_others_are_not(spark):
    items = [(i, words(i, 1, 40)) for i in range(20)]
    rng, docs = random.Random(2), []
    for i, text in items:
        chars = list(text)
        for _ in range(len(chars) // 15):  # deliberately damaged copies
            chars[rng.randrange(len(chars))] = rng.choice("klm")
        docs += [(i, words(100 + i, 1) + "\n" + "".join(chars).upper() + "! " + words(200 + i, 1)), (50 + i, words(300 + i, 1))]
    frames = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    found = benchmark_overlap.find_passages(*frames).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i) for i in range(20)}
    assert benchmark_overlap.without_benchmark(*frames).count() == 20


def test_alignment_matches_edit_distance():
    rng = random.Random(4)
    for _ in range(200):
        a, b = ([rng.randrange(1, 4) for _ in range(rng.randrange(1, n))] for n in (9, 14))
        cost = [0] * (len(b) + 1)
        for x in a:
            row = [cost[0] + 1]
            for j, y in enumerate(b):
                row.append(min(cost[j] + (x != y), cost[j + 1] + 1, row[-1] + 1))
            cost = row
        found = benchmark_overlap.aligned(np.array(a, np.uint32), np.array(b, np.uint32), 4)
        assert (found[0] if found else None) == (min(cost) if min(cost) <= 4 else None)


def test_mixture_reaches_its_weights(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    mixed = mixing.mix(docs, mixing.mix_plan(docs, most_repeats=2.0)).withColumn("n", mixing.word_count())
    total = mixed.agg(F.sum("n")).first()[0]
    for row in mixed.groupBy("source").agg(F.sum("n").alias("n"), F.first("mix_weight").alias("w"), F.max("mix_copy").alias("c")).collect():
        assert abs(row.n / total - row.w) < 0.005 and row.c <= 1
    shares = docs.groupBy("source").agg(F.sum(mixing.word_count()).alias("n"))
    shares = shares.withColumn("share", F.col("n") / F.lit(float(shares.agg(F.sum("n")).first()[0])))
    exponent, p = mixing.solve_exponent(shares, 2.99, None), np.array([r.share for r in shares.collect()])
    w = p**exponent / (p**exponent).sum()
    assert abs(-(w * np.log(w)).sum() - 2.99) < 1e-4


def test_records_round_trip_and_damage(spark, sf0001):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain, docs, folder = Tokenizer.from_file(path), spark.read.parquet(f"{sf0001}/documents.parquet"), fresh_path(spark, "records")
    index, start, expected = token_records.write_records(docs, folder, path, 2), 0, []
    for r in docs.orderBy("doc_id").collect():
        ids = [*plain.encode(r.text or "", add_special_tokens=False).ids, 2]
        expected.append((r.doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_records.read_records(spark, folder).collect())) == expected
    with open(f"{folder.removeprefix('file://')}/records/{index.first().file}", "r+b") as file:  # deliberately damaged
        file.seek(14)
        file.write(b"\xff\xff")
    with pytest.raises(Exception, match="damaged record"):
        token_records.read_records(spark, folder).collect()


def test_word_by_word_encoding_is_exact():
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder, plain = token_records.encoder(path), Tokenizer.from_file(path)
    texts = ["", " ", " a", "a  b", "a\n b", "a \n b  ", "x\ty z", "l'été don't  we'll", "日本 語　x", "a\x1c y", "<|endoftext|> a<|endoftext|>", "one <|endoftext|> two", "é 😀 é",
             "x Straße, straße... naïve!? a_b c' d\u00a0e f÷g rock'n'roll word,word (word)"]
    expected = [plain.encode(text, add_special_tokens=False).ids for text in texts]
    assert [np.frombuffer(ids, encoder.dtype).tolist() for ids in encoder.encode(texts)] == expected


def test_full_word_store_keeps_the_words_at_hand(monkeypatch):
    encoder = token_records.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoder.encode(["so the cat sat"])
    learned, learn = [], encoder._learn
    monkeypatch.setattr(token_records, "WORDS_KEPT", 1)
    monkeypatch.setattr(encoder, "_learn", lambda words: (learned.append(words), learn(words)))
    ids = encoder.encode(["so the cat ran"])
    assert learned == [{"ran"}] and set(encoder.words) == {"the", "cat", "ran"}
    assert encoder.tokenizer.decode(np.frombuffer(ids[0], encoder.dtype).tolist()) == "so the cat ran"


def test_checksum_of_the_standard_text():
    crc = 0xE3069283  # CRC-32C of the digits 1 to 9
    assert checksums.masked_checksums([b"123456789"]) == [((crc >> 15 | crc << 17) + checksums.MASK_DELTA) & 0xFFFFFFFF]


def test_sketches_estimate_containment():
    long = words(1, 1, 60_000)
    part, other = long[1000:90_000], words(2, 1, 20_000)
    a, b, c = map(sketch.sketch, (long, part, other))
    assert sketch.containment(a, b) > 0.97 and sketch.containment(a, c) < 0.03
    assert sketch.merge(b, c).tolist() == sketch.merge(c, b).tolist()
    assert sketch.unpacked(sketch.packed(a)).tolist() == a.tolist()


def test_short_texts_are_found_inside_long_ones(spark):
    long = words(1, 1, 20_000)
    parts = [long[i * 500:i * 500 + 100] for i in range(100)]
    whole = sketch.sketch(long)
    assert all(sketch.containment(sketch.sketch(part), whole) == 1 for part in parts)
    half = long[700:1300] + words(2, 1)[:600]
    shingles = {half[i:i + 16] for i in range(len(half) - 15)}
    docs = spark.createDataFrame([(4, half), (3, long), (2, parts[0]), (1, long)], "doc_id long, text string")
    found = {r.doc_id: r.near_next for r in sketch.edited_copies(docs).collect()}
    assert (found[3], found[2], found[1]) == (1, 1, found[4]) and abs(found[4] - sum(x in long for x in shingles) / len(shingles)) < 0.15


def test_edited_copies_match_brute_force(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    docs = sorted(((r.doc_id, r.text or "") for r in docs), reverse=True)
    found, seen = {r.doc_id: r for r in jobs.edited_copy_likeness(spark, sf001).collect()}, {}
    for (doc_id, text), (next_id, following) in zip(docs, docs[1:] + docs[:1]):
        r, moved = found[doc_id], len(text) // 3
        edited = text[:len(text) - moved] + following[:moved]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        own, copy, other = map(sketch.unpacked, (r.fingerprint, r.edited_fingerprint, found[next_id].fingerprint))
        assert (r.near_edited, r.near_next) == (sketch.containment(own, copy), sketch.containment(own, other))
        assert seen.setdefault(text, r.fingerprint) == r.fingerprint
        if len(text) > 1000:
            a, b, c = ({x[i:i + 16] for i in range(len(x) - 15)} for x in (text, edited, following))
            assert abs(r.near_edited - len(a & b) / min(len(a), len(b))) < 0.2
            assert len(c) < 1000 or abs(r.near_next - len(a & c) / min(len(a), len(c))) < 0.2
    assert sum(len(r.fingerprint) for r in found.values()) < 0.65 * sum(len(text.encode()) for _, text in docs)


def test_labeller_on_unseen_layouts_and_pages(spark, sf001):
    model, made = block_labeller.trained(), [Layouts(77).page() for _ in range(1)] + [Layouts(78 + i).page() for i in range(60)]
    likely = model.probabilities(block_labeller.Features([[block for block, _ in page] for page in made]))
    assert np.mean((likely > 0.5) == [label for page in made for _, label in page]) > 0.97
    story = "The town hall was rebuilt in the spring, and many people came to see the work of the masons. " * 3
    page = (f"<body><header class=site-header><a href=/>My Site</a></header><div class=cookie-notice>We use cookies.</div><div id=content><h1>Title &amp; more"
            f"</h1><p>{story}<p>{story}</div><aside class=sidebar><ul><li><a href=x>Other story</a></ul></aside><div class=comments><p>{story} I agree.</div><footer>© 2024</footer>")
    assert block_labeller.main_texts(model, [page, ""]) == ["\n".join(["Title & more", story.strip(), story.strip()]), ""]
    pages = spark.read.parquet(f"{sf001}/pages.parquet").withColumn("inside", F.regexp_extract("html", "(?s)<article>(.*?)(</article>|$)", 1))
    truth = {r.page_id: "\n".join(b.text for b in html_blocks.blocks(r.inside)) for r in pages.collect()}
    found = {r.page_id: r.text for r in jobs.page_main_text(spark, sf001).collect()}
    assert sum(found[k] == v for k, v in truth.items()) / len(truth) > 0.98


def test_deeply_nested_pages_and_formulas():
    story = "The town hall was rebuilt in the spring, and many people came to see the work of the masons. " * 3
    deep = lambda text: "<div class=row><div class=inner>" * 10 + f"<p>{text}</p>" + "</div></div>" * 10
    formula = "So <math><semantics><mrow><mi>x</mi><mo>=</mo><mn>2</mn></mrow><annotation>x=2</annotation></semantics></math> holds for all of these houses."
    page = (f"<body><nav class=menu>{deep('Home')}</nav><article>{deep(story)}<p>{formula}</p></article>"
            f"<div class=comments>{deep(story + 'I agree.')}</div><footer>{deep('© 2024 All rights reserved')}</footer>")
    assert [block.path[1][0] for block in html_blocks.blocks(page)] == ["nav", "article", "article", "div", "footer"]
    assert block_labeller.main_texts(block_labeller.trained(), [page]) == [f"{story.strip()}\nSo x=2 holds for all of these houses."]


def test_preference_examples(spark):
    shared = [("user", "Hi"), ("assistant", "Hello")]  # made-up turns
    sides = {(1, True): shared + [("user", "Why?"), ("assistant", "Because.")], (1, False): shared + [("user", "Why?"), ("assistant", "No.")],
             (2, True): shared, (2, False): shared, (3, True): shared}
    turns = [(pair, side, i, role, text) for (pair, side), said in sides.items() for i, (role, text) in enumerate(said)]
    frame = spark.createDataFrame(turns + turns[:1] + [(None, True, 0, "user", "x")], "pair_id long, preferred boolean, turn int, role string, text string")
    found = {r.pair_id: r for r in preferences.preference_examples(frame).collect()}
    assert found[1].prompt.count("<|user|>") == 2 and found[1].rejected == "<|assistant|>\nNo.<|end|>\n"
    (span,) = found[1].chosen_loss
    assert found[1].chosen[span.start:span.end] == "Because.<|end|>"
    assert (found[2].chosen, found[2].rejected) == ("", "") and found[3].prompt == "" and found[3].rejected == ""


def test_pipeline_keeps_documents_and_their_columns(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf0001)
        assert sorted(kept.columns) == sorted(docs.columns) and kept.select("doc_id").distinct().count() > 0.8 * docs.count()
    assert corpus_pipeline.run(spark, sf0001).columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
