"""Stages of the corpus pipeline on made-up documents."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def test_rules_learn_from_bad_documents_that_are_gone_already(spark, tmp_path):
    # invented word lists, every fourth one shouted junk; the first half is labelled
    rng, rows = random.Random(3), []
    for k in range(400):
        text = " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 8))) for _ in range(60))
        rows.append((k, text.upper().replace(" ", "!! ") if k % 4 == 0 else text, "aa", "s", len(text)))
    spark.createDataFrame(rows, DOCS).write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(k, int(k % 4 > 0)) for k in range(200)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    left = spark.createDataFrame([row for row in rows if row[0] >= 200 or row[0] % 4], DOCS)
    kept = {r["doc_id"] for r in corpus_pipeline.within_rules(spark, left, str(tmp_path)).collect()}
    assert kept == {k for k in range(400) if k % 4}


def _prose(seed, words=60):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 8))) for _ in range(words))


@pytest.fixture
def tables(spark, tmp_path):
    """Invented documents, every fourth one junk, all with a label."""
    rows = [(k, _prose(k).upper().replace(" ", "!! ") if k % 4 == 0 else _prose(k), "aa", "s", 300) for k in range(400)]
    spark.createDataFrame(rows, DOCS).write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(k, int(k % 4 > 0)) for k in range(400)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    return str(tmp_path)


SHARED = _prose(99_999)
# clean texts whose ids are missing or shared, a repeated row, a near copy, a shared passage and texts without words
ODD = [
    (None, _prose(1001)), (None, _prose(1002)), (7, _prose(1003)), (7, _prose(1004)), (8, _prose(1005)), (8, _prose(1005)),
    (9, _prose(1006, 200)), (10, _prose(1006, 200) + " end"), (11, _prose(1007) + " " + SHARED),
    (12, _prose(1008) + " " + SHARED), (13, None), (14, ""), (15, " \n"),
]


def _odd(spark):
    rows = [(i, t, "aa", "s", 300) for i, t in ODD]
    return spark.createDataFrame(rows, DOCS)


def _found(df):
    return sorted(((r["doc_id"], r["text"]) for r in df.collect()), key=str)


@pytest.mark.parametrize("stage", ["good_quality", "within_rules"])
def test_classifier_stages_keep_clean_documents_without_own_id(spark, tables, stage):
    function = getattr(corpus_pipeline, stage)
    every = spark.read.parquet(f"{tables}/documents.parquet")
    # ids beyond those of the labels
    docs = every.unionByName(_odd(spark).withColumn("doc_id", F.col("doc_id") + 1000))
    kept = function(spark, docs, tables)
    assert kept.columns == docs.columns
    found = _found(kept.where("coalesce(doc_id, 1000) >= 1000"))
    wanted = [(i and i + 1000, text) for i, text in ODD if (text or "").strip()]
    assert [row for row in found if (row[1] or "").strip()] == sorted(wanted, key=str)
    assert {r["doc_id"] for r in kept.where("doc_id < 1000").collect()} == {k for k in range(400) if k % 4}
    assert function(spark, docs.limit(0), tables).count() == 0


def test_one_of_each_group_stays(spark, tables):
    docs = _odd(spark)
    kept = corpus_pipeline.one_of_each(spark, docs, tables)
    gone = [(8, _prose(1005)), (10, _prose(1006, 200) + " end")]
    expected = list(ODD)
    for row in gone:
        expected.remove(row)
    assert _found(kept) == sorted(expected, key=str) and kept.columns == docs.columns


def test_shared_passages_are_cut(spark, tables):
    docs = _odd(spark).where("doc_id in (7, 11, 12, 13, 14, 15)")
    kept = corpus_pipeline.without_repeats(spark, docs, tables)
    assert kept.columns == docs.columns
    found = _found(kept)
    assert [row for row in found if row[0] == 7] == sorted([row for row in ODD if row[0] == 7], key=str)
    assert {i for i, _ in found} == {7, 11, 12} and not any(SHARED[10:-10] in text for _, text in found)


def test_whole_run_packs_what_is_left(spark, tables):
    packed = corpus_pipeline.run(spark, tables)
    assert {r["doc_id"] for r in packed.select("doc_id").distinct().collect()} == {k for k in range(400) if k % 4}
