"""The text operators against brute force, round trips and held-out rows.

All texts here are made up for the tests.
"""

import hashlib
import os
import random
import string
import re
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from klimspark.llm import bpe, decontaminate, html_text, language, licenses, quality_model, quality_rules, similar, stages, token_store, web_archive

WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "ru", "é") for b in ("ta", "vo", "shi", "", "da")]


def words(n, seed):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def texts():
    base = words(300, 1)
    changed = base.split()
    changed[40] = "other"
    rows = [None, "", " \n ", "one", "one", "one two three", "A b c d", "a B c d", base, base, " ".join(changed), base[:-200], words(3000, 2)]
    return rows + [words(n, n) for n in (5, 12, 40, 200)] + [words(60, 7) + " " + words(12, 5), "x" * 30_000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash", i) for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string, component_id long").repartition(3).cache()


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def shingles(text, n=4):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i : i + n]) for i in range(max(1, len(found) - n + 1))} if found else set()


def groups(sets, percent):
    root = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return root


def test_near_duplicates_match_all_pairs(docs):
    sets = [shingles(t) for t in texts()]
    root = groups(sets, 85)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar.near_duplicates(docs).collect()}
    assert found == {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_near_duplicates_of_a_given_similarity(spark):
    rows = [words(n, n) + " " + words(extra, 99) for n in (20, 60, 300) for extra in (0, n // 8, n // 5, n // 4, n // 3)]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    sets = [shingles(t, 5) for t in rows]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar.near_duplicates(docs, length=5, percent=80).collect()}
    assert found == {i: (len(s), r) for i, (s, r) in enumerate(zip(sets, groups(sets, 80), strict=True))}


def test_pipeline_drops_a_copy_with_a_fifth_more(spark, small_dir):
    docs = spark.createDataFrame([(1, words(300, 1)), (2, words(300, 1) + " " + words(60, 2)), (3, words(300, 3))], "doc_id long, text string")
    assert sorted(r.doc_id for r in stages.distinct_documents(spark, docs, small_dir).collect()) == [1, 3]


def test_pipeline_tells_rows_with_one_id_apart(spark, small_dir):
    a, b, c = (words(80, seed) for seed in (1, 2, 3))
    docs = spark.createDataFrame([(7, a), (7, b), (7, b), (None, b), (None, c), (None, c), (5, a)], "doc_id long, text string")
    kept = stages.distinct_documents(spark, docs, small_dir)
    assert kept.columns == docs.columns
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, [(5, a), (7, b), (None, c)]))


def test_pipeline_judges_rows_with_one_id_by_their_own_text(spark, small_dir):
    passage = spark.read.parquet(f"{small_dir}/benchmark.parquet").where("length(text) > 200").first().text
    hit = words(30, 1) + " " + passage + " " + words(30, 2)
    docs = spark.createDataFrame([(1, hit), (1, words(40, 3)), (None, hit), (None, words(40, 4)), (None, None), (2, words(40, 5))], "doc_id long, text string")
    kept = stages.clean_documents(spark, docs, small_dir)
    assert sorted(str(r.text) for r in kept.collect()) == sorted([words(40, 3), words(40, 4), "None", words(40, 5)])


def test_near_duplicates_of_no_documents(docs):
    assert similar.near_duplicates(docs.limit(0)).count() == 0


def test_overlap_matches_brute_force(spark, docs):
    items = [(1, words(300, 1)[400:600]), (2, "A b"), (3, None), (4, "..."), (5, words(12, 5)), (5, words(12, 5)), (6, "never seen")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    windows = {}
    for item, text in items:
        w = split(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[i : i + 10]), set()).add(str(item))
    for row in decontaminate.benchmark_overlap(docs, benchmark).collect():
        w, hit, found = split(texts()[row.doc_id]), set(), set()
        for window, ids in windows.items():
            for i in range(len(w) - len(window) + 1):
                if tuple(w[i : i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    found |= ids
        assert (row.n_words, row.n_hit, row["items"]) == (len(w), len(hit), sorted(found))


def test_only_odd_words_are_split_by_the_vocabulary_rules():
    encoder, split = bpe.Encoder(vocabulary("byte_bpe_50k.json")), []
    ids = encoder._ids
    encoder._ids = lambda words: split.extend(words) or ids(words)
    text = "First plain words,\nThen Übung*** and\nmore, it's"
    assert encoder.encode(text).tolist() == encoder.library.encode(text, add_special_tokens=False).ids
    assert set(split) == {"First", ",", "***", " it's"}


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoding_equals_the_library(name):
    from tokenizers import Tokenizer

    library, encoder, decoder = Tokenizer.from_file(vocabulary(name)), bpe.Encoder(vocabulary(name)), bpe.Decoder(vocabulary(name))
    letters = "ab'sSΣİtre \n\té́中½!?*\x1c\x85　"
    pick = random.Random(3)
    odd = ["".join(pick.choices(letters, k=40)) for _ in range(300)] + ["a<|endoftext|>b", "".join(pick.choices("abdehinrt", k=40_000)), ""]
    for text in [*filter(None, texts()), *odd]:
        ids = library.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text).tolist() == ids
        assert decoder.decode(np.array(ids, np.uint32)) == library.decode(ids, skip_special_tokens=False)


def test_encoding_keeps_every_row(docs):
    rows = {r.doc_id: r for r in bpe.encode_and_decode(docs, vocabulary("byte_bpe_50k.json")).collect()}
    assert {i: r.decoded for i, r in rows.items()} == {i: t or "" for i, t in enumerate(texts())}


def test_token_store_round_trip(spark, docs):
    path = tempfile.mkdtemp(prefix="run-") + "/store"
    token_store.write_tokens(docs, path, vocabulary("byte_bpe_50k.json"), end_id=2)
    encoder, start = bpe.Encoder(vocabulary("byte_bpe_50k.json")), 0
    for row in sorted(token_store.read_tokens(spark, path).collect()):
        expected = [*encoder.encode(texts()[row.doc_id]).tolist(), 2]
        assert (row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist()) == (start, len(expected), expected)
        start += len(expected)


def test_archive_rebuilds_records(spark):
    page = "<p>" + "long " * 40 + "é</p>"
    rows = [(3, "u3", page), (1, "u\r\n1", page), (2, None, "short"), (4, "u4", "short"), (5, "u5", None)]
    path = tempfile.mkdtemp(prefix="run-") + "/archive"
    web_archive.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), path, "2024-01-01T00:00:00Z")
    found = {r.page_id: r for r in web_archive.read_archive(spark, path).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in found.items()} == {3: ("revisit", 1), **{i: ("response", None) for i in (1, 2, 4, 5)}}
    for i, _, html in rows:
        data = (html or "").encode()
        assert bytes(found[i].payload) == data and found[i].payload_digest == hashlib.sha256(data).hexdigest()
    assert bytes(found[1].record).endswith(b"\r\n\r\n" + page.encode() + b"\r\n\r\n") and bytes(found[3].record).endswith(b"Content-Length: 0\r\n\r\n\r\n\r\n")


def test_main_text_of_pages():
    page = """<html><head><title>t</title></head><body><header>Top</header><nav><ul><li>Menu<li>More</ul></nav>
      <div class="cookie-notice">We use cookies, of course.</div><article><h1>Title &amp; more</h1><p>First <b>bold</b>
      text,<br>next.<p>Second.</p><aside>Related</aside><script>var a = "</p>";</script></article>
      <section id=comments><p>I disagree, and at some length, with all of this.</p></section><footer>&copy; us</footer>"""
    assert html_text.main_text(page) == "Title & more\nFirst bold text, next.\nSecond."
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<p>") == ""
    assert html_text.main_text("<div><p>Plain text, without an article.</p></div>") == "Plain text, without an article."
    assert html_text.main_text('<p title="a > b">Text') == "Text"


def test_tag_paths_tell_the_text_of_pages_without_telling_names():
    story = "A long report, with commas, and several sentences. It goes on, and on. " * 3
    text = story.strip()
    menu = "<div class=x1><ul><li><a href=1>Home</a><li><a href=2>News</a></ul></div>"
    page = f"{menu}<div class=x2><h1>Title</h1><p>{story}<p>Short.<ul><li>One thing<li>Another</ul><p>{story}</div><div class=x3>Copyright us</div>"
    assert html_text.main_text(page) == f"Title\n{text}\nShort.\nOne thing\nAnother\n{text}"
    plain = f"<div><ul><li>Home<li>News<li>Contact</ul></div><div><h1>Title</h1><p>{story}</div><div>Copyright us</div>"
    assert html_text.main_text(plain) == f"Title\n{text}"
    assert html_text.main_text(f"<div><h1>Title</h1><p>Intro</p><div>{story}</div></div>") == f"Title\nIntro\n{text}"
    assert html_text.main_text(f'<article><header><h1 class="entry-header">Title</h1>by us</header><p>{story}</article>') == f"Title\n{text}"
    assert html_text.main_text("<h1>Only a title</h1>") == "Only a title"
    assert html_text.main_text("<div>" + "<p>" + story * 20_000) == (story * 20_000).strip()


def test_rule_measures(spark):
    rows = [(1, "a b c d e x a b c d e\n\na b\na b"), (2, None), (3, "é# |\n \n ")]
    df = spark.createDataFrame(rows, "id int, text string").select("id", quality_rules.measure(F.col("text")).alias("m")).select("id", "m.*")
    assert sorted(map(tuple, df.collect())) == [(1, 15, 15, 0, 1, 10), (2, 0, 0, 0, 0, 0), (3, 2, 3, 2, 0, 0)]


def test_cutoffs_need_enough_labels(spark):
    schema = "doc_id int, lang string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    rows = [(i, "en" if i < 4000 else None, 100, 500, 0, 0, 0) for i in range(4050)]
    measured = spark.createDataFrame(rows, schema)
    found = {r.lang: r for r in quality_rules.choose_cutoffs(measured, measured, risk=0.02, error=0.05).collect()}
    assert found["en"].symbols_per_word_cutoff == 0.05 and found[None].symbols_per_word_cutoff is None
    junk = spark.createDataFrame([(1, "en", 10, 50, 9, 0, 0), (2, "xx", 10, 50, 9, 0, 0), (3, "en", 0, 0, 0, 0, 0)], schema)
    verdicts = quality_rules.apply_cutoffs(junk, quality_rules.choose_cutoffs(measured, measured, 0.02, 0.05))
    assert {r.doc_id: r.rules_failed for r in verdicts.collect()} == {1: True, 2: False, 3: False}


def test_quality_on_held_out_documents(spark):
    def text(i):
        return words(60, i) + {0: " nasty rude", 1: " ### $$$ ***", 2: ""}[i % 3]

    docs = spark.createDataFrame([(i, text(i)) for i in range(900)] + [(900, None)], "doc_id int, text string")
    ratings = docs.where("doc_id < 600").select("doc_id", (F.col("doc_id") % 3).alias("grade"))
    model = quality_model.fit_quality(docs, ratings, top=2)
    rows = docs.select("doc_id", quality_model.quality(model, docs).alias("q")).select("doc_id", "q.*").where("doc_id >= 600").collect()
    right = [(r.best_probability >= 0.5) == (r.doc_id % 3 == 2) for r in rows if r.doc_id < 900]
    assert sum(right) >= 0.95 * len(right)
    assert [r.best_probability for r in rows if r.doc_id == 900] == [0]


def test_languages_of_held_out_texts(spark):
    kinds = {"aa": ["kata", "lovo", "mishi"], "bb": ["wert", "quorp", "zynd"]}
    rows = [(i, lang, " ".join(random.Random(i).choices(kinds[lang], k=20))) for i in range(100) for lang in kinds]
    docs = spark.createDataFrame(rows + [(0, None, None), (0, None, "12 !"), (0, None, "")], "i int, lang string, text string")
    models = language.learn_languages(docs.where("i < 50"))
    found = docs.select("i", "lang", language.identify(models, docs).alias("f")).select("i", "lang", "f.*").where("i >= 50 OR lang IS NULL").collect()
    assert all(r.lang_pred == (r.lang or "und") and 0 <= r.score <= 1 for r in found)
    assert language.learn_languages(docs.limit(0)) is None


def test_license_notices():
    found = licenses.find_licenses(words(50, 1) + "\nLicensed under the Apache License, Version 2.0.\n" + words(50, 2))
    assert [(f["license"], f["coverage"], f["first_word"]) for f in found] == [("Apache-2.0", 1.0, 50)]
    assert licenses.find_licenses(None) == licenses.find_licenses(words(500, 3)) == []
    mit = licenses.TEMPLATES[6][1].replace("Software", "Program", 1)
    assert [f["license"] for f in licenses.find_licenses(mit)] == ["MIT"]


def test_large_language_models_keep_rare_languages(spark):
    kinds = {"aa": ["kata", "lovo", "mishi"], "bb": ["wert", "quorp", "zynd"], "cc": ["жук", "ёлка", "мир"]}
    rows = [(i, lang, " ".join(random.Random(i).choices(kinds[lang], k=9))) for i in range(60) for lang in kinds if lang != "cc" or i % 20 == 0]
    docs = spark.createDataFrame([*rows, (0, None, None), (0, None, "12 !"), (1, None, "kata wert new")], "i int, lang string, text string")
    small, large = (language.learn_languages(docs, most_cells=n) for n in (2_000_000, 20))
    assert isinstance(large, language.LanguageTables) and large.sharpness == small.sharpness
    expected, found = (sorted(map(str, language.with_language(m, docs, "f").selectExpr("i", "lang", "text", "f.lang_pred", "round(f.score, 3)").collect())) for m in (small, large))
    assert found == expected and len(found) == len(rows) + 3
    assert all(r.f.lang_pred == r.lang for r in language.with_language(large, docs.where("lang = 'cc'"), "f").collect())


def test_language_confidence_ignores_the_order_of_rows(spark):
    kinds = {"aa": ["kata", "lovo", "mishi", "wert"], "bb": ["wert", "quorp", "zynd", "kata"]}
    rows = [(lang, " ".join(random.Random(i).choices(kinds[lang], k=5))) for lang in kinds for i in range(300)]
    sharpness = {language.learn_languages(spark.createDataFrame(r, "lang string, text string")).sharpness for r in (rows, rows[::-1])}
    assert len(sharpness) == 1


def test_models_of_many_languages_stay_in_tables(spark):
    rows = [(f"l{i}", " ".join(random.Random(i).choices(string.ascii_lowercase, k=30)) + " " + chr(0x4E00 + i) * 9) for i in range(200)]
    docs = spark.createDataFrame(rows, "lang string, text string")
    models = language.learn_languages(docs, most_cells=100_000)  # 1,200 windows or so, but 200 languages
    assert isinstance(models, language.LanguageTables)
    assert all(r.f.lang_pred == r.lang for r in language.with_language(models, docs.limit(20), "f").collect())


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Licensed under MIT OR Apache-2.0", ["MIT", "Apache-2.0"]),
        ("License: MIT", ["MIT"]),
        ("// SPDX-License-Identifier: (MIT OR Apache-2.0) AND CC-BY-4.0", ["MIT", "Apache-2.0", "CC-BY-4.0"]),
        ("SPDX-License-Identifier: GPL-2.0-only WITH Classpath-exception-2.0 OR MIT", ["GPL-2.0", "MIT"]),
        ("Wir fahren mit dem Rad or mit dem Bus.", []),
        ("SPDX-License-Identifier: GPL-3.0-or-later", ["GPL-3.0-or-later"]),
    ],
)
def test_license_expressions(text, expected):
    assert [f["license"] for f in licenses.find_licenses(text)] == expected


@pytest.mark.parametrize(
    "text",
    [
        "Released under the BSD License.",
        "Released under the new license.",
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "Licensed under the Apache License, Version 1.1.",
    ],
)
def test_notices_of_other_licenses_are_told_apart(text):
    assert not {f["license"] for f in licenses.find_licenses(text)} & {"MIT", "CC-BY-4.0", "GPL-3.0", "Apache-2.0"}


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Use is subject to the BSD 3-Clause License, that is, you may copy it under the BSD 3-Clause License.", "BSD-3-Clause"),
        ("This file is made available under the terms of the Eclipse Public License v2.0.", "EPL-2.0"),
        ("You can redistribute it under the terms of the GNU Affero General Public License, version 3.", "AGPL-3.0"),
        ("You can use it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.", "LGPL-2.1-or-later"),
        ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy was not distributed", "MPL-2.0"),
        ("# SPDX-License-Identifier: CC0-1.0", "CC0-1.0"),
        ("This is free and unencumbered software released into the public domain.", "Unlicense"),
        ("The photos are shared under a Creative Commons Attribution-ShareAlike 4.0 International License.", "CC-BY-SA-4.0"),
    ],
)
def test_notices_of_common_licenses(text, expected):
    assert [f["license"] for f in licenses.find_licenses(words(40, 1) + "\n" + text + "\n" + words(40, 2))] == [expected]


def test_full_license_texts():
    folder = os.path.join(os.path.dirname(licenses.__file__), "license_texts")
    for name in os.listdir(folder):
        with open(os.path.join(folder, name), encoding="utf-8") as file:
            text = words(50, 1) + "\n" + file.read().replace("copyright", "rights") + "\n" + words(50, 2)
        assert [f["license"] for f in licenses.find_licenses(text)] == [name.removesuffix(".txt")]
    clauses = dict(licenses.TEMPLATES)
    for name in ("BSD-2-Clause", "BSD-3-Clause", "ISC", "0BSD", "MIT-0", "Zlib", "BSL-1.0"):
        assert [f["license"] for f in licenses.find_licenses(words(50, 1) + clauses[name] + words(50, 2))] == [name]


def test_notices_in_other_words():
    found = licenses.find_licenses("The code is licensed under the MIT License, the text is licensed under a CC BY 4.0 license.")
    assert [f["license"] for f in found] == ["MIT", "CC-BY-4.0"]


def test_pipeline_keeps_columns(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").withColumn("_found", F.lit(1))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small_dir)
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count()
