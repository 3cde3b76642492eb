"""From raw documents to packed training sequences.

Five stages, each applied to all that the one before kept.  Every stage is a
function ``(spark, docs, tables_dir) -> DataFrame``; all but the last return the
columns of ``documents``.  Classifiers learn from the ``labels`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.llm.byte_encoding import VOCABULARY
from lakeloom.llm.common import read_table, stored, tokenizer_file
from lakeloom.llm.packing import pack
from lakeloom.llm.quality_classifier import fit_quality, score_quality
from lakeloom.llm.quality_rules import apply_rules, fit_rules
from lakeloom.llm.repeated_passages import remove_repeats
from lakeloom.llm.shingle_join import join_similar

#: A repeated passage of fifty words has at least about this many bytes.
PASSAGE_BYTES = 200


def _named(docs: DataFrame) -> DataFrame:
    """Documents with a key of their own in ``_row``: ids may be missing or shared by different texts."""
    return docs.withColumn("_row", F.struct("doc_id", F.xxhash64("doc_id", "text").alias("mark")))


def _only(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The documents whose key was kept."""
    return docs.join(verdicts.where("kept").select("_row").distinct(), "_row", "left_semi")


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects.

    A NULL text is judged as an empty one; repeated rows share their verdict.
    """
    model, docs = fit_quality(docs, read_table(spark, tables_dir, "labels")), _named(docs)
    return _only(docs, score_quality(docs, model, id_col="_row")).drop("_row")


def within_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject, those with a NULL or empty text included.

    The rules learn from all labelled documents, since few bad ones are left by now.
    """
    known = read_table(spark, tables_dir, "documents")
    trees, docs = fit_rules(known, read_table(spark, tables_dir, "labels")), _named(docs)
    return _only(docs, apply_rules(docs, trees, id_col="_row")).drop("_row")


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, and one of repeated rows.

    Documents without words, NULL texts included, are like no other and stay.
    """
    docs = _named(docs)
    return _only(docs, join_similar(docs, id_col="_row")).dropDuplicates(["_row"]).drop("_row")


def without_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that several documents share; drop documents of which nothing is left.

    A document with a NULL or blank text goes, too.
    """
    docs = _named(docs)
    cut = remove_repeats(docs, length=PASSAGE_BYTES, id_col="_row").where(F.col("kept_text").rlike(r"\S"))
    cut = cut.select("_row", F.col("kept_text").alias("text")).dropDuplicates(["_row"])
    rest = docs.drop("text", "n_chars").join(cut, "_row")
    return rest.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(
        *(name for name in docs.columns if name != "_row")
    )


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack what is left into sequences of 2048 tokens."""
    return pack(docs, tokenizer_file(VOCABULARY))


STAGES = [
    ("quality_classifier", good_quality),
    ("quality_rules", within_rules),
    ("near_duplicates", one_of_each),
    ("repeated_passages", without_repeats),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder; each stage's result is a table on the shared storage."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
