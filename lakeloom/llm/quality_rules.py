"""Quality rules: fixed limits on document statistics, then boosted trees learnt from labels."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.llm.boosting import TreeEnsemble, fit_trees
from lakeloom.llm.common import read_table
from lakeloom.llm.text_statistics import COUNTS, RATIOS, measure_text

#: More of these never makes a document better.
FALLING = ("symbol_share", "dup_line_share", "repeat_word_share", "echo_share", "upper_share")


def labelled_sample(labels: DataFrame, label_col: str, rows: int, id_col: str) -> DataFrame:
    """At most ``rows`` labelled ids, chosen by a hash of the id, with their 0/1 ``label``."""
    usable = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1))
    picked = usable.select(id_col, F.col(label_col).cast("double").alias("label"))
    return picked.orderBy(F.xxhash64(F.lit(7), id_col), "label").limit(rows)


def _statistics(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    def measure(batches):
        for batch in batches:
            rows = [measure_text(text.as_py() or "")[1] for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.float64()))], [id_col, "ratios"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(measure, f"`{id_col}` {kind}, ratios array<double>")


def fit_rules(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_rows: int = 20_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> TreeEnsemble | None:
    """Fit the trees on at most ``max_rows`` labelled documents; None if the labels do not hold both classes."""
    sample = labelled_sample(labels, label_col, max_rows, id_col)
    texts = docs.select(id_col, text_col).join(F.broadcast(sample), id_col)
    rows = _statistics(texts, id_col, text_col).join(F.broadcast(sample), id_col).select("ratios", "label").toPandas()
    if rows["label"].nunique() < 2:
        return None
    monotone = np.array([-1 if name in FALLING else 0 for name in RATIOS])
    return fit_trees(np.stack(rows["ratios"].to_numpy()), rows["label"].to_numpy(), monotone)


def apply_rules(
    docs: DataFrame,
    trees: TreeEnsemble | None,
    min_score: float = 0.5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Judge every document by the fixed limits and the trees.

    Returns the id column, the counts ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, then ``base_failed``
    (fewer than 20 words, or over 30% of the words in repeated 8-word
    windows), ``kept`` and the trees' ``score`` (NULL without trees).

    A NULL or empty text has no words and fails.  Repeated rows are judged
    each; ids may be NULL; an empty table gives an empty one.
    """

    def judge(batches):
        for batch in batches:
            measured = [measure_text(text.as_py() or "") for text in batch.column(1)]
            counts = np.array([c for c, _ in measured], dtype=np.int64).reshape(-1, len(COUNTS))
            failed = (counts[:, 0] < 20) | (100 * counts[:, 4] > 30 * counts[:, 0])
            if trees is None:
                score, kept = pa.nulls(len(measured), pa.float64()), ~failed
            else:
                found = trees.probability(np.array([r for _, r in measured]).reshape(-1, len(RATIOS)))
                score, kept = pa.array(found), ~failed & (found >= min_score)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(column) for column in counts.T), pa.array(failed), pa.array(kept), score],
                [id_col, *COUNTS, "base_failed", "kept", "score"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    counts = ", ".join(f"{name} long" for name in COUNTS)
    schema = f"`{id_col}` {kind}, {counts}, base_failed boolean, kept boolean, score double"
    return docs.select(id_col, text_col).mapInArrow(judge, schema)


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rules' verdict on every document, with trees fitted on the quality labels."""
    docs = read_table(spark, tables_dir, "documents")
    return apply_rules(docs, fit_rules(docs, read_table(spark, tables_dir, "labels")))
