import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from lakeloom.llm.boosting import fit_trees
from lakeloom.llm.language_id import BUCKETS, fit_languages, ngram_buckets, predict_languages
from lakeloom.llm.license_scan import scan_licenses
from lakeloom.llm.quality_classifier import fit_quality, score_quality
from lakeloom.llm.quality_rules import apply_rules, fit_rules
from lakeloom.llm.text_statistics import measure_text

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def made_up(count):
    """Invented documents: plain word lists, and every fourth one shouted junk."""
    rng, rows, labels = random.Random(9), [], []
    for k in range(count):
        lang, letters = rng.choice([("aa", "abcde"), ("bb", "vwxyz")])
        text = " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 8))) for _ in range(60))
        bad = k % 4 == 0
        rows.append((k, text.upper().replace(" ", "!! ") if bad else text, lang, f"s{k % 3}", len(text)))
        labels.append((k, 0 if bad else 1))
    return rows, labels


def test_trees_keep_the_declared_order():
    rng = np.random.default_rng(1)
    rows = rng.normal(size=(2000, 3))
    labels = (rows[:, 0] + np.sin(3 * rows[:, 1]) + rng.normal(size=2000) < 0).astype(float)
    trees = fit_trees(rows, labels, np.array([-1, 0, 0]))
    steps = np.repeat(rows[:50], 40, axis=0)
    steps[:, 0] = np.tile(np.linspace(-3, 3, 40), 50)
    assert (np.diff(trees.probability(steps).reshape(50, 40), axis=1) <= 1e-12).all()
    assert ((trees.probability(rows) > 0.5) == labels).mean() > 0.75


def test_statistics_by_hand():
    window = "a b c d e f g h"
    counts, _ = measure_text(f"{window} x {window}\n#1 é z\n\n#1 é z")
    assert counts == [21, 8 + 1 + 8 + 10, 2, 1, 16]
    assert measure_text("")[0] == [0] * 5


def test_rules_and_classifier_separate_held_out_rows(spark):
    rows, labels = made_up(400)
    odd = [(1000, None, None, None, None), (1001, "", "aa", "s0", 0), (None, "few words", None, None, -5)]
    docs = spark.createDataFrame(rows + odd, DOCS)
    known = spark.createDataFrame(labels[:200], "doc_id long, quality int")
    judged = {r["doc_id"]: r["kept"] for r in apply_rules(docs, fit_rules(docs, known)).collect()}
    scored = {r["doc_id"]: r["kept"] for r in score_quality(docs, fit_quality(docs, known)).collect()}
    for found in (judged, scored):
        assert len(found) == 403
        assert np.mean([found[k] == bool(label) for k, label in labels[200:]]) > 0.97
    assert not judged[1000]
    # without labels of both kinds only the fixed limits decide
    assert fit_rules(docs, known.limit(0)) is None and fit_quality(docs, known.limit(0)) is None
    assert apply_rules(docs, None).where("kept").count() == 400
    assert score_quality(docs.limit(0), None).count() == 0


def test_languages_of_held_out_rows(spark):
    rows, _ = made_up(200)
    docs = spark.createDataFrame(rows + [(900, None, "aa", None, 0), (901, "12 !?", "aa", None, 0)], DOCS)
    model = fit_languages(docs.where("doc_id < 100"))
    found = {r["doc_id"]: r for r in predict_languages(docs, model).collect()}
    assert all(found[k]["lang_pred"] == lang for k, _, lang, _, _ in rows)
    assert {found[900]["lang_pred"], found[901]["lang_pred"]} == {"und"}
    assert all(0 <= r["score"] <= 1 for r in found.values())
    nothing = fit_languages(docs.limit(0))
    assert {r["lang_pred"] for r in predict_languages(docs, nothing).collect()} == {"und"}


def test_licences_stated_and_inherited(spark):
    files = [
        ("a/LICENSE", "Released under the MIT License.", 1.0),
        ("a/x/y/code.py", "plain", 1.0),
        ("a/x/COPYING", "Licensed under the Apache License, Version 2.0.", 1.0),
        ("a/b.py", "# This work is licensed under the GNU General Public License, version 3.\ncode", 1.0),
        ("a/license_tool.py", "text that mentions a license among many other unrelated words of prose", 1.0),
        ("c/d.py", None, 1.0),
        (None, "", 1.0),
        ("c/d.py", None, 1.0),
    ]
    found = scan_licenses(spark.createDataFrame(files, "path string, text string, cosine double")).collect()
    assert sorted((r["path"] or "", r["license"], r["found_in"]) for r in found if r["license"]) == [
        ("a/LICENSE", "MIT", "file"),
        ("a/b.py", "GPL-3.0", "file"),
        ("a/license_tool.py", "MIT", "directory"),
        ("a/x/COPYING", "Apache-2.0", "file"),
        ("a/x/y/code.py", "Apache-2.0", "directory"),
    ]
    assert len(found) == len(files)


def test_every_language_is_learnt(spark):
    # 520 invented languages with a letter of their own each
    letters = [chr(c) for c in range(0x4E00, 0x4E00 + 520)]
    rows = [(k, f"{letter}{letter} {letter}", f"l{k}") for k, letter in enumerate(letters)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    found = predict_languages(docs, fit_languages(docs), keep=("lang",))
    assert found.where("lang_pred <> lang").count() == 0


def test_languages_equal_naive_bayes_by_hand(spark):
    rows = [(k, text, lang) for k, (text, lang) in enumerate(
        [("abba ab", "x"), ("baab bbb", "x"), ("acca caac", "y"), ("cab", "z"), (None, "x"), ("ab", None)])]
    model = fit_languages(spark.createDataFrame(rows, "doc_id int, text string, lang string"))
    uses = {lang: Counter() for lang in "xyz"}
    for _, text, lang in rows:
        if text and lang:
            uses[lang].update(ngram_buckets(text).tolist())
    for text in ("abc", "cabba", "b"):
        odds = {}
        for lang, counts in uses.items():
            total = sum(counts.values()) + BUCKETS / 2
            odds[lang] = sum(math.log((counts[b] + 0.5) / total) for b in ngram_buckets(text).tolist())
        best = max(odds, key=odds.get)
        names, scores = model.predict([text])
        assert names == [best]
        assert math.isclose(scores[0], 1 / sum(math.exp(v - odds[best]) for v in odds.values()), rel_tol=1e-9)


def _rule_counts(text):
    """The documented counts, word by word."""
    blank = re.compile("[\x20\x09-\x0d]+")
    words = [w for w in blank.split(text) if w]
    lines = [line for line in text.split("\n") if blank.sub("", line)]
    seen = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
    repeated = {k + n for k in range(len(words) - 7) if seen[tuple(words[k : k + 8])] > 1 for n in range(8)}
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)]


def test_counts_equal_those_word_by_word():
    rng = random.Random(2)
    for _ in range(300):
        text = "".join(rng.choice(["a", "b", "é", " ", " ", "\n", "\t", "#", " ", "a b a b a b a b a "]) for _ in range(rng.randint(0, 60)))
        assert measure_text(text)[0] == _rule_counts(text), repr(text)


def test_columns_of_any_name_are_allowed(spark):
    rows, labels = made_up(200)
    docs = spark.createDataFrame(rows, DOCS).withColumn("label", F.lit("x")).withColumn("score", F.lit(1))
    marks = spark.createDataFrame(labels, "doc_id long, quality int")
    assert score_quality(docs, fit_quality(docs, marks)).where("kept").count() == 150
    files = docs.selectExpr("'a/LICENSE' AS path", "'MIT License' AS text", "1 AS own", "2 AS given").limit(1)
    assert scan_licenses(files).select("own", "given", "license").first() == (1, 2, "MIT")
